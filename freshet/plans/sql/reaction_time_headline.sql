SELECT (SELECT count(*) FROM storm_reaction_times) AS events_total, count(*) AS dams_with_lag,
    median(median_h) AS median_of_medians, count(xcorr_h) AS dams_compared,
    count(*) FILTER (abs(median_h - xcorr_h) <= 3) AS dams_agreeing
FROM reaction_time_summary LEFT JOIN rain_inflow_cross_correlation USING (damcode)
