WITH downloaded AS (
    SELECT q_damcode AS damcode, count(*) AS n_raw FROM raw_dam_hourly GROUP BY q_damcode
)
SELECT damcode, damnm, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS grid_hours,
    count(*) FILTER (is_gap) AS gap_hours,
    ((20000 * gap_hours // grid_hours + 1) // 2) / 100 AS gap_pct,
    n_raw - (grid_hours - gap_hours) AS dup_removed,
    count(*) FILTER (fix_hour24) AS fixed_hour24, count(*) FILTER (fix_comma) AS fixed_comma,
    count(*) FILTER (h.inflow_le0) AS inflow_le0,
    ((20000 * count(*) FILTER (h.inflow_le0) // (grid_hours - gap_hours) + 1) // 2) / 100
        AS inflow_le0_pct,
    count(*) FILTER (inflow_outlier) AS inflow_outliers
FROM clean_dam_hourly h JOIN downloaded USING (damcode) LEFT JOIN dam_codes USING (damcode)
GROUP BY damcode, damnm, n_raw
