WITH raises AS (
    SELECT scenario_id, damcode, min(later.step) AS raise_step
    FROM replay_steps opening JOIN replay_steps later USING (scenario_id, damcode)
    WHERE opening.step = 0 AND later.step > 0 AND later.outflow_3h >= 1.2 * opening.outflow_3h + 10
    GROUP BY scenario_id, damcode
)
SELECT r.scenario_id, r.damcode, raise_step,
    CASE WHEN min(step) = 0 THEN 'alarmed_at_start' WHEN min(step) > 0 THEN 'warned'
        ELSE 'silent' END AS verdict,
    if(verdict = 'warned', raise_step - min(step), NULL) AS lead_h,
    if(verdict = 'warned', raise_step - min(step) FILTER (status = 'danger'), NULL) AS danger_lead_h
FROM raises r
LEFT JOIN replay_steps a ON a.scenario_id = r.scenario_id AND a.damcode = r.damcode
    AND step <= raise_step AND status IN ('warn', 'danger') AND level_m < plan_m
GROUP BY r.scenario_id, r.damcode, raise_step
