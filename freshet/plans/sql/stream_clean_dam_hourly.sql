SELECT DISTINCT ON (damcode, ts)
    damcode, ts, inflow_raw, outflow, storage, storage_pct, level_m, rain_mm,
    coalesce(inflow_raw <= 0, false) AS inflow_le0, fix_hour24, fix_comma
FROM dam_hourly_rows
WHERE ts IS NOT NULL
ORDER BY damcode, ts, inflow_raw DESC, outflow DESC, storage DESC, storage_pct DESC,
    level_m DESC, rain_mm DESC, fix_hour24 DESC, fix_comma DESC
