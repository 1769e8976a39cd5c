SELECT damcode, horizon_h, ts, s3, actual FROM forecast_test_rows
