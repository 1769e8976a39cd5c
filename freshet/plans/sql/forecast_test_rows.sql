-- The test rows of every dam and horizon with enough rows to train and to test.
WITH examples AS (
    SELECT damcode, unnest([3, 6, 12]) AS horizon_h, ts, year, s3, unnest([y3, y6, y12]) AS actual
    FROM dam_features
), models AS (
    SELECT damcode, horizon_h, count(*) FILTER (year <= 2022) AS n_train,
        quantile_cont(actual, 0.95) FILTER (year <= 2022) AS high_water
    FROM examples WHERE s3 + actual IS NOT NULL GROUP BY damcode, horizon_h
    HAVING n_train >= 5000 AND count(*) FILTER (year >= 2024) >= 2000
)
SELECT *, round(actual, 6) >= round(high_water, 6) AS is_high,
    damcode IN (SELECT damcode FROM upstream_gauge_features) AS gauged
FROM examples JOIN models USING (damcode, horizon_h)
WHERE year >= 2024 AND s3 + actual IS NOT NULL
