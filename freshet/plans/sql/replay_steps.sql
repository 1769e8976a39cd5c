-- The judged steps of every scenario, with what followed them.
WITH futures AS (
    SELECT *, list(level_m) OVER ahead AS actual_levels, max(level_m) OVER ahead AS actual_max,
        avg(outflow_3h) OVER ahead AS actual_release,
        list(inflow_3h) OVER ahead AS inflows, list(outflow_3h) OVER ahead AS outflows
    FROM scenario_series
    WINDOW ahead AS (
        PARTITION BY scenario_id, damcode ORDER BY step ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING
    )
)
SELECT f.*, kind, t.plan_m, status, inflow_path, safe_q, enough,
    CASE WHEN status IS NULL OR list_count(actual_levels) < 12 THEN 'gap'
        WHEN f.level_m >= t.plan_m THEN 'already'
        WHEN status = 'danger' THEN if(actual_max >= t.plan_m, 'tp', 'fp')
        ELSE if(actual_max >= t.plan_m, 'fn', 'tn') END AS outcome,
    CASE WHEN outcome IN ('tp', 'fn') THEN true
        WHEN outcome IN ('fp', 'tn') THEN (actual_release >= 1.2 * outflow_3h + 10) IS TRUE
    END AS acted
FROM futures f JOIN dam_thresholds t USING (damcode)
LEFT JOIN balance_results USING (scenario_id, damcode, ts)
WHERE judgeable AND step <= 72
