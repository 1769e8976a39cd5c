WITH ratios AS (
    SELECT *, max_inflow / nullif(median(max_inflow) OVER (PARTITION BY damcode), 0) AS ratio
    FROM annual_flood_summary WHERE long_record
)
SELECT year, count(*) AS n_dams, median(ratio) AS flood_index, median(rain_total) AS median_rain,
    avg(heavy_days) AS mean_heavy_days
FROM ratios GROUP BY year
