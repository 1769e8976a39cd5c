WITH wet AS (
    SELECT *, hidx - lag(hidx) OVER (PARTITION BY damcode ORDER BY ts) AS pause
    FROM clean_dam_hourly WHERE rain_mm > 0
), numbered AS (
    SELECT *, count(*) FILTER (pause > 6) OVER (PARTITION BY damcode ORDER BY ts) AS storm FROM wet
)
SELECT damcode, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS wet_hours,
    round(sum(rain_mm), 6) AS rain_total, max(rain_mm) AS peak_rain,
    first(ts ORDER BY rain_mm DESC, ts) AS rain_peak_ts
FROM numbered GROUP BY damcode, storm HAVING rain_total >= 30
