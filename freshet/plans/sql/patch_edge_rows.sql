WITH marked AS (
    SELECT *, clock = q_to || ' 24:00' AS is_edge,
        min(fetched_at) OVER one_file AS first_at,
        min(fetched_at) FILTER (clock = q_to || ' 24:00') OVER one_file AS edge_at
    FROM file_rows WHERE dataset IN ('rain_hourly', 'level_hourly')
    WINDOW one_file AS (PARTITION BY dataset, file_name)
)
SELECT dataset, file_name, count(*) FILTER (fetched_at = first_at) AS rows_before,
    count(*) FILTER (is_edge AND fetched_at = edge_at AND edge_at > first_at) AS edge_added,
    rows_before + edge_added AS rows_after,
    CASE WHEN edge_at = first_at THEN 'had_edge' WHEN edge_at > first_at THEN 'patched'
        ELSE 'no_edge' END AS edge_state
FROM marked GROUP BY dataset, file_name, first_at, edge_at
