SELECT damcode, ts, level_m, peak_level, plan_m, guide_m, hours_to_plan, hours_to_guide, status
FROM balance_results WHERE scenario_id = ''
