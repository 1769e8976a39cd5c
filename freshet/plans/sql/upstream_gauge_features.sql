WITH rain AS (
    SELECT damcode, ts, avg(rain_mm) AS up_rain FROM clean_rain_hourly GROUP BY damcode, ts
), river AS (
    SELECT g.damcode, g.ts, sum(g.flow) FILTER (g.flow > 0) AS up_flow,
        avg(g.level_m - a.level_m) AS up_dlev1, avg(g.level_m - b.level_m) AS up_dlev3
    FROM clean_level_hourly g
    LEFT JOIN clean_level_hourly a ON a.stn = g.stn AND a.hidx = g.hidx - 1
    LEFT JOIN clean_level_hourly b ON b.stn = g.stn AND b.hidx = g.hidx - 3
    GROUP BY g.damcode, g.ts
)
SELECT damcode, ts, up_rain,
    sum(up_rain) OVER (hours ROWS 2 PRECEDING) AS up_rain_sum3,
    sum(up_rain) OVER (hours ROWS 5 PRECEDING) AS up_rain_sum6,
    sum(up_rain) OVER (hours ROWS 11 PRECEDING) AS up_rain_sum12,
    sum(up_rain) OVER (hours ROWS 23 PRECEDING) AS up_rain_sum24,
    up_dlev1, up_dlev3, up_flow, up_flow - lag(up_flow, 3) OVER hours AS up_flow_d3
FROM clean_dam_hourly LEFT JOIN rain USING (damcode, ts) LEFT JOIN river USING (damcode, ts)
WHERE damcode IN (SELECT damcode FROM rain UNION SELECT damcode FROM river)
WINDOW hours AS (PARTITION BY damcode ORDER BY ts)
