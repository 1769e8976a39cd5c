SELECT ts, coalesce(t.basin, 'all') AS basin, count(*) AS n_dams,
    count(*) FILTER (status = 'danger') AS n_danger, count(*) FILTER (status = 'warn') AS n_warn,
    count(*) FILTER (status = 'ok') AS n_ok, count(*) - count(status) AS n_no_data,
    coalesce(list(damcode ORDER BY damcode) FILTER (status <> 'ok'), []) AS alert_dams
FROM clean_dam_hourly JOIN dam_thresholds t USING (damcode)
LEFT JOIN assess_flood_status USING (damcode, ts)
WHERE judgeable GROUP BY ts, ROLLUP (t.basin)
