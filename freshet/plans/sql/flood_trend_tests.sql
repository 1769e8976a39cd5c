SELECT name AS metric, n_years, tau, round(p, 3) AS p_value, slope_per_year,
    if(p_value < 0.05, if(tau > 0, 'up', 'down'), 'none') AS verdict, top_year
FROM yearly_trends WHERE family = 'index'
