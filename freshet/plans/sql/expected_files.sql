-- The files of a complete collection.
WITH series AS (
    SELECT 'dam_hourly' AS dataset, damcode AS code, 2020 AS since FROM dam_codes
    UNION SELECT 'dam_daily', damcode, 2006 FROM dam_codes
    UNION SELECT kind || '_hourly', damcode || '_' || stn, 2020
        FROM flatten_gauge_catalog WHERE kind = 'level' OR NOT is_test
    UNION SELECT 'weather_hourly', stnid, 2020 FROM weather_stations
)
SELECT dataset, code || '_' || y AS file_name, y::INT AS year
FROM series JOIN range(2006, 2026) years(y) ON y >= since
