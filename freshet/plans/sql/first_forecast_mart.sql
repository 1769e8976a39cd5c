WITH floors AS (
    SELECT damcode, unnest(['all', 'high_water']) AS scope,
        unnest([min(future), list_sort(list(future))[(9 * count(*) + 9) // 10]]) AS least_future
    FROM first_forecast_pairs GROUP BY damcode
)
SELECT damcode, 6 AS horizon_h, scope, count(*) AS n,
    avg(abs(future - inflow)) AS mae_persist, avg(abs(future - mean3)) AS mae_mean3,
    100 * (1 - mae_mean3 / nullif(mae_persist, 0)) AS improve_pct
FROM first_forecast_pairs JOIN floors USING (damcode)
WHERE future >= least_future GROUP BY damcode, scope
