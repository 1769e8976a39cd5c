SELECT stn, ts, damcode, n[1] AS level_m, n[2] AS flow, fetched_at, first_fetched_at, n_received
FROM gauge_readings WHERE kind = 'level'
