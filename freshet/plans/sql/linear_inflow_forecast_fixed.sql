SELECT damcode, horizon_h, n_train, count(*) AS n_test, avg(abs(actual - s3)) AS mae_base
FROM forecast_test_rows GROUP BY damcode, horizon_h, n_train
