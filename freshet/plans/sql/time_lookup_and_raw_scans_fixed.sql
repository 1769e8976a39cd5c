WITH texts AS (
    SELECT *, replace(inflowqy, ',', '') AS digits, try_cast(digits AS DOUBLE) AS amount
    FROM raw_dam_hourly
), readings AS (
    SELECT *,
        if(
            regexp_full_match(digits, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(amount),
            amount, NULL
        ) AS inflow
    FROM texts
), dams AS (
    SELECT count(*) AS n, avg(inflow) AS mean FROM readings GROUP BY q_damcode
), lookup AS (
    SELECT count(*) AS result_rows, sum(inflow) AS answer FROM dam_month_slice
)
SELECT unnest(['csv_flat', 'parquet_flat', 'parquet_by_year']) AS layout, 'dam_month' AS question, *
FROM lookup
UNION ALL SELECT 'json_raw', 'dam_counts', count(*), sum(n)::DOUBLE FROM dams
UNION ALL SELECT 'json_raw', 'dam_means', count(*), sum(mean) FROM dams
UNION ALL SELECT 'json_raw', 'raw_month_mean', 1, avg(inflow)
FROM readings WHERE q_from[:4] = '2023' AND obsrdt LIKE '07-%'
