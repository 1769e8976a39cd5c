WITH nearby AS (
    SELECT damcode, ts, count(*) AS n, avg(temp_c) AS temp_c, avg(humidity) AS humidity,
        avg(snow_cm) AS snow_cm, avg(rain_mm) AS rain
    FROM nearest_weather_stations JOIN clean_weather_hourly ON stn = stnid GROUP BY damcode, ts
), record AS (
    SELECT damcode, ts, true AS in_record
    FROM clean_dam_hourly SEMI JOIN nearest_weather_stations USING (damcode)
)
SELECT damcode, ts, coalesce(n, 0)::INT AS n_stations, temp_c, humidity, snow_cm,
    sum(rain) OVER (hours RANGE INTERVAL 71 HOUR PRECEDING) AS rain_3d,
    sum(rain) OVER (hours RANGE INTERVAL 167 HOUR PRECEDING) AS rain_7d,
    sum(rain) OVER (hours RANGE INTERVAL 719 HOUR PRECEDING) AS rain_30d
FROM record FULL JOIN nearby USING (damcode, ts)
WINDOW hours AS (PARTITION BY damcode ORDER BY ts)
QUALIFY in_record
