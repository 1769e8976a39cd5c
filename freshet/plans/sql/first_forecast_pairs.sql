-- The hours with an inflow now, one and two hours earlier and six hours later.
SELECT t.damcode, t.year, t.inflow, (t.inflow + a.inflow + b.inflow) / 3 AS mean3,
    f.inflow AS future
FROM clean_dam_hourly t
JOIN clean_dam_hourly a ON a.damcode = t.damcode AND a.hidx = t.hidx - 1
JOIN clean_dam_hourly b ON b.damcode = t.damcode AND b.hidx = t.hidx - 2
JOIN clean_dam_hourly f ON f.damcode = t.damcode AND f.hidx = t.hidx + 6
WHERE t.inflow + a.inflow + b.inflow + f.inflow IS NOT NULL
