SELECT DISTINCT ON (damcode)
    damcode, ts, level_m, peak_level, status, hours_to_plan, hours_to_guide, safe_q
FROM balance_results WHERE scenario_id = '' ORDER BY damcode, ts DESC
