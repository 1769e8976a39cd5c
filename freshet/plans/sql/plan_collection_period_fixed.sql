WITH period AS (
    SELECT DISTINCT dataset, file_name[:-5] || y AS file_name, y::INT AS year
    FROM expected_files, range(2006, 2027) years(y)
), sized AS (
    SELECT dataset, file_name, year, coalesce(n_rows, 0) AS n_rows,
        n_rows IS NOT NULL OR saves IS NOT NULL AS present
    FROM period
    LEFT JOIN (SELECT dataset, file_name, count(*) AS n_rows FROM file_rows GROUP BY ALL)
        USING (dataset, file_name)
    LEFT JOIN (
        SELECT dataset, file_name, count(*) AS saves
        FROM ingest_log WHERE ingest_log.n_rows IS NOT NULL GROUP BY ALL
    ) USING (dataset, file_name)
)
SELECT dataset, file_name, year, op, make_date(year, 1, 1) AS date_from,
    least(make_date(year, 12, 31), DATE '2026-10-09') AS date_to,
    CASE WHEN dataset LIKE 'dam%' THEN 400 WHEN dataset LIKE 'weather%' THEN 999 ELSE 500 END
        AS page_size,
    present, n_rows,
    if(present, NULL, row_number() OVER (PARTITION BY dataset, present ORDER BY year DESC, file_name))
        AS queue_pos
FROM sized JOIN dataset_operations USING (dataset)
