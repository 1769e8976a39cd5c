WITH large AS (
    SELECT * FROM storm_reaction_times
    QUALIFY peak_inflow >= quantile_cont(peak_inflow, 0.75) OVER (PARTITION BY damcode)
), chosen AS (
    SELECT DISTINCT ON (damcode) * FROM large JOIN reaction_time_summary USING (damcode)
    ORDER BY damcode, abs(lag_h - median_h), peak_inflow DESC, start_ts
)
SELECT damcode, ts, rain_mm, inflow, ts = rain_peak_ts AS is_rain_peak,
    ts = inflow_peak_ts AS is_inflow_peak, lag_h
FROM chosen JOIN clean_dam_hourly USING (damcode)
WHERE ts BETWEEN start_ts - INTERVAL 12 HOUR AND inflow_peak_ts + INTERVAL 35 HOUR
