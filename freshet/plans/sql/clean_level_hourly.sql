SELECT stn, ts, damcode, date_diff('hour', TIMESTAMP '2006-01-01', ts)::INT AS hidx,
    n[1] AS level_m, n[2] AS flow, fix_hour24, fix_comma, year(ts)::INT AS year
FROM gauge_readings WHERE kind = 'level'
