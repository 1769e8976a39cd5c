WITH forecasts AS (
    SELECT scenario_id, damcode, step, bool_and(has_forecast) AS has_all
    FROM holdout_replay_forecast_fixed GROUP BY scenario_id, damcode, step
), facts AS (
    SELECT scenario_id,
        CASE WHEN NOT has_all OR level_m + storage + inflow_3h + outflow_3h IS NULL
                OR list_count(actual_levels) < 12 THEN 'gap'
            WHEN level_m >= plan_m THEN 'already'
            WHEN actual_max >= plan_m THEN 'reached' ELSE 'not_reached' END AS fact
    FROM replay_steps JOIN forecasts USING (scenario_id, damcode, step)
)
SELECT s.scenario_id, count(*) FILTER (fact = 'gap') AS gap,
    count(*) FILTER (fact = 'already') AS already, count(*) FILTER (fact = 'reached') AS reached,
    count(*) FILTER (fact = 'not_reached') AS not_reached, operator_raises
FROM replay_alert_score s LEFT JOIN facts f ON s.scenario_id IN (f.scenario_id, 'all')
GROUP BY s.scenario_id, operator_raises
