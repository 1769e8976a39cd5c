-- The states that can be projected: those of the whole record (scenario_id '') and of each replay.
WITH releases AS (
    SELECT damcode, ts,
        avg(outflow) OVER (PARTITION BY damcode ORDER BY ts ROWS 2 PRECEDING) AS release_now
    FROM clean_dam_hourly
), states AS (
    SELECT '' AS scenario_id, damcode, ts, level_m, storage,
        s3 AS inflow_now, release_now, s3, s3_d3
    FROM remove_band_spikes JOIN releases USING (damcode, ts) JOIN dam_features USING (damcode, ts)
    UNION ALL
    SELECT scenario_id, damcode, ts, level_m, storage, inflow_3h, outflow_3h, s3, s3_d3
    FROM scenario_series JOIN dam_features USING (damcode, ts)
)
SELECT states.*, plan_m, guide_m, max_outflow, l0 + (storage - s0) * slope AS on_curve
FROM states JOIN dam_thresholds USING (damcode) JOIN hot_dam_hours USING (damcode, ts)
JOIN curve_segments USING (damcode)
WHERE judgeable AND storage > s_after AND storage <= s_until
    AND level_m + inflow_now + release_now + s3 + s3_d3 IS NOT NULL
