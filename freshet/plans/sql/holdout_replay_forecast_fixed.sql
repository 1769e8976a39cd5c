WITH horizons AS (
    SELECT unnest([3, 6, 9, 12]) AS horizon_h
), steps AS (
    SELECT scenario_id, damcode, step, horizon_h, ts,
        if(year(peak_ts) BETWEEN 2020 AND 2022, '2023-2025', '2020-2022') AS train_years
    FROM scenario_series JOIN pick_flood_peaks USING (scenario_id), horizons WHERE step <= 72
)
SELECT steps.*, f.s3, later.s3 AS actual, f.s3 IS NOT NULL AND (n >= 3000) IS TRUE AS has_forecast
FROM steps LEFT JOIN holdout_training_rows USING (damcode, horizon_h, train_years)
LEFT JOIN dam_features f USING (damcode, ts)
LEFT JOIN dam_features later
    ON later.damcode = steps.damcode AND later.ts = steps.ts + to_hours(steps.horizon_h)
