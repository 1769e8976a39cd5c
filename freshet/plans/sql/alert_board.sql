SELECT ts,
    (row_number() OVER (
        PARTITION BY ts ORDER BY status, hours_to_plan, hours_to_guide, damcode
    ))::INT AS place,
    damcode, basin, status, hours_to_plan, hours_to_guide, level_m, peak_level,
    if(plan_m = low_m, NULL, least(1, greatest(0, (level_m - low_m) / (plan_m - low_m))))
        AS fill_now
FROM assess_flood_status JOIN dam_thresholds USING (damcode, plan_m)
WHERE status <> 'ok' QUALIFY place <= 10
