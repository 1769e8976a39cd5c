SELECT unnest(['m0', 'm1', 'm2', 'm3', 'm4']) AS stage, horizon_h, gauged,
    count(DISTINCT damcode) AS n_dams, count(*) AS n_test, count(*) FILTER (is_high) AS n_high,
    avg(abs(actual - s3)) AS mae_base
FROM forecast_test_rows GROUP BY horizon_h, gauged
