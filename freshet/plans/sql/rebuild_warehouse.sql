SELECT 'clean_dam_hourly' AS table_name, year, count(*) AS n_rows
FROM clean_dam_hourly GROUP BY year
UNION ALL SELECT 'clean_dam_daily', year, count(*) FROM clean_dam_daily GROUP BY year
UNION ALL SELECT 'clean_rain_hourly', year, count(*) FROM clean_rain_hourly GROUP BY year
UNION ALL SELECT 'clean_level_hourly', year, count(*) FROM clean_level_hourly GROUP BY year
UNION ALL SELECT 'clean_weather_hourly', year, count(*) FROM clean_weather_hourly GROUP BY year
UNION ALL SELECT 'dam_quality_report', 0, count(*) FROM dam_quality_report
UNION ALL SELECT 'quality_summary', 0, count(*) FROM quality_summary
UNION ALL SELECT 'first_forecast_mart', 0, count(*) FROM first_forecast_mart
