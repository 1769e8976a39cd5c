WITH forecasts AS (
    SELECT scenario_id, damcode, (count(*) FILTER (has_forecast))::INT AS n_forecasts
    FROM holdout_replay_forecast_fixed GROUP BY scenario_id, damcode
)
SELECT scenario_id, damcode, min(ts) AS start_ts, list(level_m ORDER BY step) AS levels,
    list(storage ORDER BY step) AS storages, list(inflow_3h ORDER BY step) AS inflows,
    list(outflow_3h ORDER BY step) AS outflows, list(rain_mm ORDER BY step) AS rains, n_forecasts
FROM scenario_series JOIN forecasts USING (scenario_id, damcode)
GROUP BY scenario_id, damcode, n_forecasts
