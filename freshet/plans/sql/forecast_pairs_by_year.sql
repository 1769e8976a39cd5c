SELECT damcode, year, count(*) AS n_pairs FROM first_forecast_pairs GROUP BY damcode, year
