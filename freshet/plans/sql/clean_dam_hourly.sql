WITH usual AS (
    SELECT damcode, list_sort(list(inflow_raw))[(999 * count(*) + 999) // 1000] AS maximum
    FROM stream_clean_dam_hourly WHERE inflow_raw > 0 GROUP BY damcode
), judged AS (
    SELECT *,
        inflow_raw > 10 * maximum
            AND inflow_raw > 10 * coalesce(lag(inflow_raw) OVER hours, 0)
            AND inflow_raw > 10 * coalesce(lead(inflow_raw) OVER hours, 0) AS spike
    FROM stream_clean_dam_hourly LEFT JOIN usual USING (damcode)
    WINDOW hours AS (PARTITION BY damcode ORDER BY ts)
), grid AS (
    SELECT damcode, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM stream_clean_dam_hourly GROUP BY damcode
)
SELECT damcode, ts, date_diff('hour', TIMESTAMP '2006-01-01', ts)::INT AS hidx,
    CASE WHEN spike IS NOT TRUE THEN inflow_raw END AS inflow,
    inflow_raw, outflow, storage, storage_pct, level_m, rain_mm,
    j.inflow_le0 IS TRUE AS inflow_le0, spike IS TRUE AS inflow_outlier,
    j.fix_comma IS NULL AS is_gap, j.fix_hour24 IS TRUE AS fix_hour24,
    j.fix_comma IS TRUE AS fix_comma, year(ts)::INT AS year
FROM grid LEFT JOIN judged j USING (damcode, ts)
