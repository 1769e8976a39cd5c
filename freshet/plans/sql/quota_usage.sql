SELECT key_no, op, logged_at::DATE AS call_date, count(*) AS used,
    first(problem ORDER BY logged_at DESC, problem = 'unauthorized' DESC)
        FILTER (problem IN ('quota_exceeded', 'unauthorized')) AS blocked,
    if(blocked IS NULL, greatest(0, 10000 - used), 0) AS calls_left,
    calls_left >= 75 AS may_start
FROM call_log GROUP BY key_no, op, call_date
