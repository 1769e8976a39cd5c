SELECT damcode, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    ((2000 * n_rows // 52608 + 1) // 2) / 10 AS coverage_pct,
    ((20000 * (n_rows - count(inflow)) // n_rows + 1) // 2) / 100 AS inflow_null_pct,
    ((20000 * count(*) FILTER (inflow_le0) // n_rows + 1) // 2) / 100 AS inflow_le0_pct,
    ((20000 * (n_rows - count(rain_mm)) // n_rows + 1) // 2) / 100 AS rain_null_pct
FROM clean_dam_hourly WHERE NOT is_gap GROUP BY damcode
