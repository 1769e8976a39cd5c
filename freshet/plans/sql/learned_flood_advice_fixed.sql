WITH models AS (
    SELECT damcode, train_years, count_if(n >= 3000) = 4 AS is_trained
    FROM holdout_training_rows GROUP BY ALL
), states AS (
    SELECT damcode, ts, basin, level_m, release_now,
        if(year(ts) BETWEEN 2020 AND 2022, '2023-2025', '2020-2022') AS train_years
    FROM project_water_levels JOIN dam_thresholds USING (damcode)
)
SELECT states.*, is_trained IS TRUE AS has_forecast
FROM states LEFT JOIN models USING (damcode, train_years)
