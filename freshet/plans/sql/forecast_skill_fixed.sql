SELECT damcode, horizon_h, count(*) AS n_test, count(*) FILTER (is_high) AS n_high,
    round(avg(abs(actual - s3)), 2) AS mae_base,
    round(avg(abs(actual - s3)) FILTER (is_high), 2) AS mae_base_high
FROM forecast_test_rows GROUP BY damcode, horizon_h
