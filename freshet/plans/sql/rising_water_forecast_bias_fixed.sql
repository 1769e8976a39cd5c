SELECT horizon_h, count(*) AS n, avg(actual) AS mean_actual,
    sum(s3) / sum(actual) AS persistence_share
FROM holdout_replay_forecast_fixed
WHERE has_forecast AND round(actual - 2 * s3, 6) > 0 GROUP BY horizon_h
