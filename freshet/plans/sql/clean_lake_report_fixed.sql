SELECT 'dam_hourly' AS dataset, (SELECT count(*) FROM raw_dam_hourly) AS raw_rows,
    count(*) AS clean_rows, count(DISTINCT damcode) AS n_series,
    min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (fix_hour24) AS hour24_fixed,
    count(*) FILTER (inflow_le0) AS inflow_le0, count(*) FILTER (inflow_outlier) AS inflow_outliers,
    count(*) FILTER (inflow IS NULL) AS inflow_null
FROM clean_dam_hourly WHERE NOT is_gap
UNION ALL
SELECT 'dam_daily', (SELECT count(*) FROM raw_dam_daily), count(*), count(DISTINCT damcode),
    min(obs_date), max(obs_date), NULL, NULL, NULL, NULL
FROM clean_dam_daily
UNION ALL
SELECT 'rain_hourly', (SELECT count(*) FROM raw_rain_hourly), count(*), count(DISTINCT stn),
    min(ts), max(ts), NULL, NULL, NULL, NULL
FROM clean_rain_hourly
UNION ALL
SELECT 'level_hourly', (SELECT count(*) FROM raw_level_hourly), count(*), count(DISTINCT stn),
    min(ts), max(ts), NULL, NULL, NULL, NULL
FROM clean_level_hourly
