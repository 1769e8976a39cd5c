WITH lists AS (
    SELECT ts, count(*) AS n_danger,
        list(damcode ORDER BY hours_to_plan, hours_to_guide, damcode) AS damcodes,
        list(hours_to_plan ORDER BY hours_to_plan) AS hours_left,
        list(basin ORDER BY hours_to_plan, hours_to_guide, damcode) AS seen
    FROM assess_flood_status JOIN dam_thresholds USING (damcode)
    WHERE status = 'danger' GROUP BY ts
)
SELECT * EXCLUDE (seen), [b FOR b, i IN seen IF list_position(seen, b) = i] AS basins FROM lists
