WITH wide AS (
    SELECT 'dam_hourly' AS dataset, (SELECT count(*) FROM raw_dam_hourly) AS raw_rows,
        count(*) AS clean_rows, count(*) FILTER (is_gap) AS is_gap,
        count(*) FILTER (fix_hour24) AS fix_hour24, count(*) FILTER (fix_comma) AS fix_comma,
        count(*) FILTER (inflow_le0) AS inflow_le0,
        count(*) FILTER (inflow_outlier) AS inflow_outlier
    FROM clean_dam_hourly
    UNION ALL BY NAME
    SELECT 'dam_daily' AS dataset, (SELECT count(*) FROM raw_dam_daily) AS raw_rows,
        count(*) FILTER (fix_comma) AS fix_comma, count(*) FILTER (inflow_le0) AS inflow_le0
    FROM clean_dam_daily
    UNION ALL BY NAME
    SELECT 'rain_hourly' AS dataset, (SELECT count(*) FROM raw_rain_hourly) AS raw_rows,
        count(*) AS clean_rows,
        count(*) FILTER (fix_hour24) AS fix_hour24, count(*) FILTER (fix_comma) AS fix_comma,
        (SELECT count(DISTINCT stn) FROM flatten_gauge_catalog WHERE is_test AND kind = 'rain')
            AS test_stations
    FROM clean_rain_hourly
    UNION ALL BY NAME
    SELECT 'level_hourly' AS dataset, (SELECT count(*) FROM raw_level_hourly) AS raw_rows,
        count(*) AS clean_rows,
        count(*) FILTER (fix_hour24) AS fix_hour24, count(*) FILTER (fix_comma) AS fix_comma,
        (SELECT count(DISTINCT stn) FROM flatten_gauge_catalog WHERE is_test AND kind = 'level')
            AS test_stations
    FROM clean_level_hourly
    UNION ALL BY NAME
    SELECT 'weather_hourly' AS dataset, (SELECT count(*) FROM raw_weather_hourly) AS raw_rows,
        count(*) AS clean_rows, count(*) FILTER (rain_blank_zero) AS rain_blank_zero,
        count(*) FILTER (rain_missing) AS rain_missing
    FROM clean_weather_hourly
)
SELECT * FROM wide UNPIVOT (n FOR item IN (COLUMNS(* EXCLUDE (dataset))))
