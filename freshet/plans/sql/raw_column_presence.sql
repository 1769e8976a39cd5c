WITH cells AS (
    SELECT 'dam_hourly' AS dataset, * FROM (SELECT * EXCLUDE (fetched_at) FROM raw_dam_hourly)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dam_daily', * FROM (SELECT * EXCLUDE (fetched_at) FROM raw_dam_daily)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rain_hourly', * FROM (SELECT * EXCLUDE (fetched_at) FROM raw_rain_hourly)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'level_hourly', * FROM (SELECT * EXCLUDE (fetched_at) FROM raw_level_hourly)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather_hourly', * FROM (SELECT * EXCLUDE (fetched_at) FROM raw_weather_hourly)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS absent,
    count(*) FILTER (cell = '') AS empty, count(*) FILTER (cell <> '') AS filled
FROM cells GROUP BY dataset, column_name
