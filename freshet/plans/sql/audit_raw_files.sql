WITH contents AS (
    SELECT dataset, file_name, count(*) AS n, count(clock) > count(DISTINCT clock) AS dup,
        dataset IN ('rain_hourly', 'level_hourly')
            AND count(*) FILTER (clock = q_to || ' 24:00') = 0 AS no_edge
    FROM file_rows GROUP BY dataset, file_name
)
SELECT dataset, count(file_name) AS expected, count(file_name) - count(queue_pos) AS have,
    count(queue_pos) AS missing, have - count(n) AS empty_files,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(*) FILTER (dup) AS dup_files, count(*) FILTER (no_edge) AS no_edge_files,
    (SELECT count(DISTINCT l.file_name) FROM ingest_log l
        WHERE l.dataset = d.dataset AND NOT is_complete) AS incomplete,
    coalesce(min(file_name, 5) FILTER (queue_pos > 0), []) AS missing_examples,
    coalesce(min(file_name, 5) FILTER (dup), []) AS dup_examples,
    coalesce(min(file_name, 5) FILTER (no_edge), []) AS no_edge_examples
FROM dataset_operations d
LEFT JOIN expected_files USING (dataset)
LEFT JOIN plan_missing_downloads USING (dataset, file_name)
LEFT JOIN contents USING (dataset, file_name)
GROUP BY d.dataset
