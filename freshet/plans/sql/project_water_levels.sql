SELECT damcode, ts, level_m, storage, release_now, inflow_path, level_path, peak_level
FROM balance_results WHERE scenario_id = ''
