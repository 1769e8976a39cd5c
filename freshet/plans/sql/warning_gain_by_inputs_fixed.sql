WITH errors AS (
    SELECT count(actual) AS n_forecasts, avg(abs(actual - s3)) AS mae_base
    FROM holdout_replay_forecast_fixed WHERE has_forecast
)
SELECT 'm' || k AS stage, n_forecasts, mae_base, reached, operator_raises
FROM learned_replay_backtest_fixed, errors, range(5) stages(k)
WHERE scenario_id = 'all'
