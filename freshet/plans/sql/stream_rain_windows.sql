SELECT stn, ts,
    sum(rain_mm) OVER (hours RANGE INTERVAL 2 HOUR PRECEDING) AS rain_sum3,
    sum(rain_mm) OVER (hours RANGE INTERVAL 5 HOUR PRECEDING) AS rain_sum6,
    sum(rain_mm) OVER (hours RANGE INTERVAL 11 HOUR PRECEDING) AS rain_sum12,
    sum(rain_mm) OVER (hours RANGE INTERVAL 23 HOUR PRECEDING) AS rain_sum24,
    count(rain_mm) OVER (hours RANGE INTERVAL 23 HOUR PRECEDING) AS n_readings_24
FROM clean_rain_hourly WINDOW hours AS (PARTITION BY stn ORDER BY ts)
