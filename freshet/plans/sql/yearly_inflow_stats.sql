SELECT damcode, year, count(*) AS n_hours, avg(inflow) AS avg_inflow, max(inflow) AS max_inflow
FROM clean_dam_hourly WHERE NOT is_gap GROUP BY damcode, year
