SELECT scope AS scenario_id, count(safe_q) AS n_cases,
    median(safe_q / actual_release) AS median_ratio,
    avg(safe_q) AS mean_advised, avg(actual_release) AS mean_actual
FROM replay_scopes
LEFT JOIN replay_steps r ON scope IN (r.scenario_id, 'all') AND NOT enough AND actual_release > 0
GROUP BY scope
