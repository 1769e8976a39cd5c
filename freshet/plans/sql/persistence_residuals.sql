-- The misses of the no-change six-hour forecast from 2024 on, beside each dam's threshold.
WITH misses AS (
    SELECT damcode, ts, year, s3, y6, round(y6 - s3, 6) AS residual
    FROM dam_features WHERE y6 - s3 IS NOT NULL
), limits AS (
    SELECT damcode, quantile_cont(abs(residual), 0.995) AS threshold
    FROM misses WHERE year = 2023 GROUP BY damcode HAVING threshold > 0
)
SELECT *, abs(residual) > threshold AS flagged
FROM misses JOIN limits USING (damcode) WHERE year >= 2024
