WITH grid AS (
    SELECT scenario_id, damcode, i::INT AS step, peak_ts + to_hours(i - 48) AS ts
    FROM pick_flood_peaks CROSS JOIN dam_thresholds CROSS JOIN range(85) steps(i)
)
SELECT scenario_id, damcode, step, ts, b.level_m, b.storage,
    avg(inflow) FILTER (inflow > 0) OVER recent AS inflow_3h,
    avg(h.outflow) OVER recent AS outflow_3h, h.rain_mm
FROM grid LEFT JOIN clean_dam_hourly h USING (damcode, ts)
LEFT JOIN remove_band_spikes b USING (damcode, ts) LEFT JOIN dam_features USING (damcode, ts)
WINDOW whole AS (PARTITION BY scenario_id, damcode),
    recent AS (PARTITION BY scenario_id, damcode ORDER BY step ROWS 2 PRECEDING)
QUALIFY 10 * count(*) FILTER (s3 IS NULL AND step <= 72) OVER whole <= 3 * 73
    AND 10 * count(*) FILTER (b.level_m IS NULL) OVER whole <= 3 * 85
