SELECT scenario_id, step, ts,
    row_number() OVER (
        PARTITION BY scenario_id, step
        ORDER BY list_position(['danger', 'warn', 'ok', NULL], b.status),
            hours_to_plan, hours_to_guide, damcode
    ) AS place,
    damcode, b.status, hours_to_plan, hours_to_guide, greatest(b.safe_q, release_now) AS advised_q
FROM replay_steps LEFT JOIN balance_results b USING (scenario_id, damcode, ts)
