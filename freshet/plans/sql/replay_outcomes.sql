SELECT scenario_id, damcode, step, status, actual_levels, actual_max, actual_release, outcome, acted
FROM replay_steps
