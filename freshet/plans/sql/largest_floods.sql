SELECT (row_number() OVER (ORDER BY peak_inflow DESC, damcode, start_ts))::INT AS place,
    * EXCLUDE (lag_centroid_h)
FROM storm_reaction_times QUALIFY place <= 12
