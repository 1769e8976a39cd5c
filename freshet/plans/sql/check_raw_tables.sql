WITH dam_rows AS (
    SELECT 'dam_hourly' AS dataset, rsvwtqy, replace(inflowqy, ',', '') AS t FROM raw_dam_hourly
    UNION ALL
    SELECT 'dam_daily', rsvwtqy, replace(inflowqy, ',', '') FROM raw_dam_daily
), traps AS (
    SELECT dataset, count(*) FILTER (rsvwtqy LIKE '%,%') AS comma_storage,
        count(*) FILTER (
            regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND try_cast(t AS DOUBLE) <= 0 AND isfinite(try_cast(t AS DOUBLE))
        ) AS inflow_le0
    FROM dataset_operations LEFT JOIN dam_rows USING (dataset)
    WHERE dataset LIKE 'dam%' GROUP BY dataset
), times AS (
    SELECT dataset, count(file_name) AS rows_total, count(clock) AS rows_with_time,
        count(*) FILTER (clock LIKE '%24시%' OR clock LIKE '% 24:00') AS hour24_rows
    FROM dataset_operations LEFT JOIN file_rows USING (dataset) GROUP BY dataset
)
SELECT * FROM times LEFT JOIN traps USING (dataset)
