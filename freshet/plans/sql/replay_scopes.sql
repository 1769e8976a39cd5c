-- What replay scores are given for: every scenario, and all of them together.
SELECT DISTINCT scenario_id AS scope FROM replay_steps UNION ALL SELECT 'all'
