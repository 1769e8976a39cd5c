-- The table made from the first downloads alone is rebuilt here, to be compared with the final one.
WITH early AS (
    SELECT DISTINCT ON (damcode, ts) * FROM (
        SELECT * FROM dam_hourly_rows
        QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY damcode, q_from[:4])
    ) WHERE ts IS NOT NULL
    ORDER BY damcode, ts, inflow_raw DESC, outflow DESC, storage DESC, storage_pct DESC,
        level_m DESC, rain_mm DESC, fix_hour24 DESC, fix_comma DESC
), records AS (
    SELECT damcode, min(ts) AS first_ts, max(ts) AS last_ts,
        list_sort(list(inflow_raw) FILTER (inflow_raw > 0))
            [(999 * count(*) FILTER (inflow_raw > 0) + 999) // 1000] AS maximum
    FROM early GROUP BY damcode
), judged AS (
    SELECT early.*,
        inflow_raw > 10 * maximum
            AND inflow_raw > 10 * coalesce(lag(inflow_raw) OVER hours, 0)
            AND inflow_raw > 10 * coalesce(lead(inflow_raw) OVER hours, 0) AS spike
    FROM early JOIN records USING (damcode)
    WINDOW hours AS (PARTITION BY damcode ORDER BY ts)
)
SELECT damcode, ts, c.inflow, c.outflow, c.storage, c.level_m, c.rain_mm, is_gap, inflow_outlier,
    CASE WHEN (ts BETWEEN first_ts AND last_ts) IS NOT TRUE THEN 'inserted'
        WHEN (c.inflow_raw, c.outflow, c.storage, c.storage_pct, c.level_m, c.rain_mm,
                c.fix_hour24, c.fix_comma, inflow_outlier, is_gap)
            IS DISTINCT FROM
            (j.inflow_raw, j.outflow, j.storage, j.storage_pct, j.level_m, j.rain_mm,
                j.fix_hour24 IS TRUE, j.fix_comma IS TRUE, spike IS TRUE, j.fix_comma IS NULL)
            THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM clean_dam_hourly c LEFT JOIN records USING (damcode) LEFT JOIN judged j USING (damcode, ts)
