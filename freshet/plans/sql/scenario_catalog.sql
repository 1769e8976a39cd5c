WITH rivers AS (
    SELECT scenario_id, river, count(*) AS n
    FROM hot_dam_hours JOIN dam_thresholds USING (damcode)
    JOIN pick_flood_peaks ON abs(date_diff('hour', peak_ts, ts)) <= 12
    WHERE hot AND river IS NOT NULL GROUP BY scenario_id, river
), ranked AS (
    SELECT scenario_id, list(river ORDER BY n DESC, river)[:3] AS names,
        list(n ORDER BY n DESC)[:3] AS counts
    FROM rivers GROUP BY scenario_id
)
SELECT scenario_id, peak_ts, peak_ts - INTERVAL 48 HOUR AS start_ts,
    peak_ts + INTERVAL 24 HOUR AS end_ts,
    (SELECT count(DISTINCT damcode) FROM scenario_series s WHERE s.scenario_id = p.scenario_id)
        AS n_dams,
    coalesce(names, []) AS top_rivers, coalesce(counts, []) AS top_counts
FROM pick_flood_peaks p LEFT JOIN ranked USING (scenario_id)
