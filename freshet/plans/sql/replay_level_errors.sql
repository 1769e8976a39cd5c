WITH used AS (
    SELECT r.*, on_curve,
        list_max(inflows) >= greatest(2, 2 * inflow_3h, inflow_3h + 50) AS big_rise
    FROM replay_steps r JOIN balance_states USING (scenario_id, damcode, ts)
    WHERE acted IS NOT NULL AND list_count(inflows) = 12 AND list_count(outflows) = 12
), volumes AS (
    SELECT scenario_id, damcode, step, level_m, on_curve, actual_max, big_rise,
        unnest(['balance', 'forecast']) AS way,
        storage + 0.0036 * (
            unnest([list_sum(inflows[:k]), list_sum(inflow_path[:k])]) - list_sum(outflows[:k])
        ) AS volume
    FROM used, range(1, 13) hours(k)
), misses AS (
    SELECT *, level_m + l0 + (volume - s0) * slope - on_curve - actual_max AS miss
    FROM volumes JOIN curve_segments USING (damcode) WHERE volume > s_after AND volume <= s_until
), errors AS (
    SELECT scenario_id, big_rise, abs(max(miss) FILTER (way = 'balance')) AS balance,
        abs(max(miss) FILTER (way = 'forecast')) AS forecast
    FROM misses GROUP BY scenario_id, damcode, step, big_rise
)
SELECT scope AS scenario_id, count(balance) AS n, avg(balance) AS mae_balance,
    avg(forecast) AS mae_forecast, count(*) FILTER (big_rise) AS n_big_rise,
    avg(forecast) FILTER (big_rise) AS mae_big_rise
FROM replay_scopes LEFT JOIN errors e ON scope IN (e.scenario_id, 'all') GROUP BY scope
