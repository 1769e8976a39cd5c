WITH records AS (
    SELECT dataset, count(*) AS n_records, max(logged_at) AS last_logged_at
    FROM ingest_log SEMI JOIN dataset_operations USING (dataset) GROUP BY dataset
)
SELECT r.dataset, n_records, last_logged_at, count(file_name) AS n_files,
    coalesce(sum(s.n_rows), 0)::BIGINT AS n_rows, count(*) FILTER (s.n_rows = 0) AS empty_files,
    count(*) FILTER (incomplete) AS incomplete_files
FROM records r LEFT JOIN ingest_file_state s ON s.dataset = r.dataset AND saves > 0
GROUP BY r.dataset, n_records, last_logged_at
