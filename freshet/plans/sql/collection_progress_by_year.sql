WITH years AS (
    SELECT e.dataset, year, count(*) AS expected, count(*) FILTER (NOT s.incomplete) AS complete,
        count(*) FILTER (s.incomplete) AS incomplete
    FROM expected_files e
    LEFT JOIN ingest_file_state s
        ON (s.dataset, s.file_name) = (e.dataset, e.file_name) AND saves > 0
    GROUP BY e.dataset, year
)
SELECT *, (50 * (2 * complete + incomplete) // expected)::INT AS done_pct,
    CASE WHEN complete = expected THEN 'done' WHEN complete + incomplete = 0 THEN 'waiting'
        ELSE 'running' END AS state
FROM years
