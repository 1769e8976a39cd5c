SELECT damcode, year, count(*) AS n_days, round(coalesce(sum(rain_mm), 0), 6) AS rain_total,
    max(inflow) AS max_inflow, count(*) FILTER (rain_mm >= 50) AS heavy_days,
    count(*) OVER dam >= 17 AND min(year) OVER dam <= 2008 AS long_record
FROM clean_dam_daily GROUP BY damcode, year HAVING count(*) >= 330
WINDOW dam AS (PARTITION BY damcode)
