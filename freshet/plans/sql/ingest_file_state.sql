WITH records AS (
    SELECT *,
        count(n_rows) OVER (
            PARTITION BY dataset, file_name ORDER BY logged_at, log_no
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) = 0 AS counts
    FROM ingest_log SEMI JOIN dataset_operations USING (dataset)
    WHERE n_rows IS NOT NULL OR edge_added <> 0
)
SELECT dataset, file_name,
    (sum(coalesce(r.n_rows, edge_added)) FILTER (counts))::BIGINT AS n_rows,
    max(coalesce(r.n_pages, 1)) FILTER (counts AND r.n_rows IS NOT NULL) AS n_pages,
    count(*) FILTER (counts AND r.n_rows IS NOT NULL AND NOT is_complete) > 0 AS incomplete,
    count(r.n_rows) AS saves
FROM records r GROUP BY dataset, file_name
