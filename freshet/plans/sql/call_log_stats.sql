WITH calls AS (
    SELECT coalesce(dataset, 'meta') AS dataset, sec, attempt, n_rows IS NULL AS failed,
        http_status IS NOT DISTINCT FROM 429 AS throttled, coalesce(problem, '') AS problem
    FROM call_log LEFT JOIN dataset_operations USING (op)
)
SELECT dataset, count(*) AS calls, count(*) FILTER (NOT failed) AS ok_calls,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (failed AND throttled) AS rate_limited,
    count(*) FILTER (failed AND NOT throttled AND problem = 'empty_body') AS empty_body,
    count(*) FILTER (failed AND NOT throttled AND problem = 'URLError') AS network_errors,
    count(*) FILTER (failed) - rate_limited - empty_body - network_errors AS other_failures,
    list_sort(list(sec))[count(*) // 2 + 1] AS median_sec
FROM calls GROUP BY dataset
