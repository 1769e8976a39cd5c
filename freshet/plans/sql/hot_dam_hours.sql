WITH surges AS (
    SELECT damcode, quantile_cont(inflow, 0.99) AS surge
    FROM clean_dam_hourly WHERE inflow > 0 GROUP BY damcode
), hours AS (
    SELECT damcode, ts, b.level_m, plan_m, limit_m, normal_m, (inflow >= surge) IS TRUE AS surging,
        CASE WHEN limit_m IS NOT NULL AND strftime(ts, '%m-%d') BETWEEN '06-21' AND '09-20'
            THEN 'limit' WHEN normal_m IS NOT NULL THEN 'normal' ELSE 'plan' END AS guide_kind
    FROM remove_band_spikes b JOIN clean_dam_hourly USING (damcode, ts)
    JOIN dam_thresholds USING (damcode) LEFT JOIN surges USING (damcode)
)
SELECT damcode, ts,
    CASE guide_kind WHEN 'limit' THEN limit_m WHEN 'normal' THEN normal_m ELSE plan_m END
        AS guide_m,
    guide_kind, surging, surging OR (level_m >= guide_m) IS TRUE AS hot
FROM hours
