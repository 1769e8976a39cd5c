-- Path, status and releases of every state.
WITH targets AS (
    SELECT scenario_id, damcode, ts, unnest(['plan', 'guide']) AS name,
        unnest([plan_m, guide_m]) - level_m + on_curve AS target
    FROM balance_states
), volumes AS (
    SELECT scenario_id, damcode, ts,
        max(s0 + (target - l0) * inverse_slope) FILTER (name = 'plan') AS at_plan,
        max(s0 + (target - l0) * inverse_slope) FILTER (name = 'guide') AS at_guide
    FROM targets JOIN curve_segments USING (damcode)
    WHERE target - 1e-9 > l_after AND target - 1e-9 <= l_until
    GROUP BY scenario_id, damcode, ts
), paths AS (
    SELECT scenario_id, damcode, ts, level_m, storage, release_now, plan_m, guide_m, max_outflow,
        list(inflow ORDER BY k) AS inflow_path, list(level ORDER BY k) AS level_path,
        max(level) AS peak_level,
        if(level_m >= plan_m - 1e-9, 0, min(k) FILTER (level >= plan_m - 1e-9))::INT
            AS hours_to_plan,
        if(level_m > guide_m + 1e-9, 0, min(k) FILTER (level > guide_m + 1e-9))::INT
            AS hours_to_guide,
        greatest(0, max((unreleased - greatest(at_plan, storage)) / (0.0036 * k))) AS needed,
        max((unreleased + 0.0432 * inflow - at_guide) / 0.0864) FILTER (k = 12) AS draining
    FROM balance_hours JOIN volumes USING (scenario_id, damcode, ts)
    GROUP BY scenario_id, damcode, ts, level_m, storage, release_now, plan_m, guide_m, max_outflow
)
SELECT *,
    CASE WHEN hours_to_plan >= 0 THEN 'danger' WHEN hours_to_guide >= 0 THEN 'warn' ELSE 'ok' END
        AS status,
    if(status = 'danger', needed, least(needed, release_now)) AS safe_q,
    safe_q <= release_now + 1e-9 AS enough
FROM paths
