WITH today AS (
    SELECT max(logged_at)::DATE AS day, count(DISTINCT key_no) AS n_keys FROM call_log
), quota AS (
    SELECT dataset, key_no,
        greatest(0, 10000 - count(*) FILTER (c.op = d.op AND logged_at::DATE = day)) AS unused
    FROM dataset_operations d, call_log c, today GROUP BY dataset, key_no
), counts AS (
    SELECT d.dataset,
        (SELECT count(*) FROM expected_files e WHERE e.dataset = d.dataset) AS expected,
        count(file_name) AS have, coalesce(sum(s.n_rows), 0)::BIGINT AS n_rows,
        count(*) FILTER (s.incomplete) AS incomplete, coalesce(avg(n_pages), 1) AS avg_pages
    FROM dataset_operations d LEFT JOIN ingest_file_state s ON s.dataset = d.dataset AND saves > 0
    GROUP BY d.dataset
), calls AS (
    SELECT *, greatest(0, expected - have) * avg_pages AS calls_left,
        (SELECT coalesce(sum(unused), 0)::BIGINT FROM quota q WHERE q.dataset = c.dataset)
            AS left_today
    FROM counts c
), days AS (
    SELECT calls.*,
        ceil(greatest(0, calls_left - left_today) / nullif(10000 * n_keys, 0))::BIGINT AS days_left
    FROM calls, today
)
SELECT days.*, day + (max(days_left) OVER ())::INT AS eta,
    if(bool_and(have >= expected) OVER (), 'done', 'running') AS run_state
FROM days, today
