SELECT horizon_h, unnest(['all', 'high_water']) AS scope,
    unnest([count(*) FILTER (mae_base >= 0.5), count(*) FILTER (mae_base_high >= 0.5)])
        AS dams_evaluated
FROM (VALUES (3), (6), (12)) horizons(horizon_h) LEFT JOIN forecast_skill_fixed USING (horizon_h)
GROUP BY horizon_h
