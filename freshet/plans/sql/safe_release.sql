SELECT damcode, ts, release_now, safe_q, enough,
    (safe_q > max_outflow + 1e-9) IS TRUE AS over_capacity,
    greatest(safe_q, release_now) AS advised_q, advised_q * 43200 AS total_m3,
    if(draining > advised_q + 1e-9, draining, NULL) AS drain_q,
    (drain_q > max_outflow + 1e-9) IS TRUE AS drain_over_capacity
FROM balance_results WHERE scenario_id = ''
