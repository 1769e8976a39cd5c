SELECT damcode, damnm, kind, count(*) AS n_events, median(lag_h) AS median_h,
    quantile_cont(lag_h, 0.25) AS q1_h, quantile_cont(lag_h, 0.75) AS q3_h,
    median(lag_centroid_h) AS median_centroid_h,
    row_number() OVER (ORDER BY median(lag_h), damcode) AS speed_rank
FROM storm_reaction_times LEFT JOIN dam_directory USING (damcode)
GROUP BY damcode, damnm, kind HAVING count(*) >= 5
