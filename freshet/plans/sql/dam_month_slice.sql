SELECT ts, inflow, is_gap
FROM clean_dam_hourly
WHERE damcode = '190000000' AND strftime(ts, '%Y-%m') = '2023-07'
ORDER BY ts
