WITH shown AS (
    SELECT damcode, min(ts) AS event_start, list(inflow ORDER BY ts) AS event_inflow
    FROM representative_storm GROUP BY damcode
)
SELECT damcode, d.damnm, d.kind, basin_km2, coverage_pct, n_events, median_h, q1_h, q3_h, xcorr_h,
    event_start, event_inflow
FROM dam_directory d LEFT JOIN dam_coverage USING (damcode)
LEFT JOIN reaction_time_summary USING (damcode)
LEFT JOIN rain_inflow_cross_correlation USING (damcode) LEFT JOIN shown USING (damcode)
