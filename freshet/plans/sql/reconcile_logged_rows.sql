WITH kept AS (
    SELECT dataset, file_name, count(*) AS n, count(DISTINCT fetched_at) AS fetches
    FROM file_rows GROUP BY dataset, file_name
)
SELECT dataset, file_name, n_rows AS logged_rows, coalesce(n, 0) AS stored_rows,
    coalesce(fetches, 0) AS downloads,
    CASE sign(stored_rows - n_rows) WHEN 0 THEN 'equal' WHEN -1 THEN 'short' WHEN 1 THEN 'extra'
        ELSE 'unlogged' END AS verdict
FROM kept FULL JOIN ingest_file_state USING (dataset, file_name)
