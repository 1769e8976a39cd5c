SELECT name AS damcode, n_years, tau, round(p, 3) AS p_value, slope_per_year,
    if(p < 0.05, if(tau > 0, 'up', 'down'), 'none') AS verdict,
    count(*) OVER (PARTITION BY verdict) AS dams_with_verdict
FROM yearly_trends WHERE family = 'dam'
