SELECT ts,
    row_number() OVER (PARTITION BY ts ORDER BY hours_to_plan, hours_to_guide NULLS LAST, damcode)
        AS place,
    damcode, basin, hours_to_plan, hours_to_guide
FROM assess_flood_status JOIN dam_thresholds USING (damcode)
WHERE status = 'danger'
