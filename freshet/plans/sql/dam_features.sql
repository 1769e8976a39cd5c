-- The part of the feature mart that needs no gauges.
WITH smooth AS (
    SELECT *, avg(inflow) FILTER (inflow > 0)
        OVER (PARTITION BY damcode ORDER BY ts RANGE INTERVAL 2 HOUR PRECEDING) AS s3
    FROM clean_dam_hourly
)
SELECT damcode, ts, rain_mm, outflow, storage_pct, s3,
    lag(s3, 1) OVER hours AS s3_lag1, lag(s3, 2) OVER hours AS s3_lag2,
    lag(s3, 3) OVER hours AS s3_lag3, lag(s3, 6) OVER hours AS s3_lag6,
    lag(s3, 12) OVER hours AS s3_lag12, s3 - s3_lag1 AS s3_d1, s3 - s3_lag3 AS s3_d3,
    sum(rain_mm) OVER (hours ROWS 2 PRECEDING) AS rain_sum3,
    sum(rain_mm) OVER (hours ROWS 5 PRECEDING) AS rain_sum6,
    sum(rain_mm) OVER (hours ROWS 11 PRECEDING) AS rain_sum12,
    sum(rain_mm) OVER (hours ROWS 23 PRECEDING) AS rain_sum24,
    lead(s3, 3) OVER hours AS y3, lead(s3, 6) OVER hours AS y6, lead(s3, 12) OVER hours AS y12,
    year, month(ts)::INT AS month, hour(ts)::INT AS hour
FROM smooth WINDOW hours AS (PARTITION BY damcode ORDER BY ts)
