-- The raw rows of all datasets with the file that each belongs to.
SELECT 'dam_hourly' AS dataset, q_damcode || '_' || q_from[:4] AS file_name,
    obsrdt AS clock, q_to, fetched_at
FROM raw_dam_hourly
UNION ALL
SELECT 'dam_daily', q_damcode || '_' || q_from[:4], obsryymtde, q_to, fetched_at
FROM raw_dam_daily
UNION ALL
SELECT 'rain_hourly', q_damcode || '_' || q_stn || '_' || q_from[:4], obsrdt, q_to, fetched_at
FROM raw_rain_hourly
UNION ALL
SELECT 'level_hourly', q_damcode || '_' || q_stn || '_' || q_from[:4], obsrdt, q_to, fetched_at
FROM raw_level_hourly
UNION ALL
SELECT 'weather_hourly', q_stn || '_' || q_from[:4], tm, q_to, fetched_at
FROM raw_weather_hourly
