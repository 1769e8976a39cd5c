WITH hours AS (
    SELECT damcode, ts, rain_mm,
        round(avg(inflow) FILTER (inflow > 0) OVER (
            PARTITION BY damcode ORDER BY ts ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
        ), 6) AS smooth
    FROM clean_dam_hourly
), responses AS (
    SELECT damcode, start_ts, rain_peak_ts, rain_total,
        max(smooth) FILTER (ts >= start_ts) AS peak_inflow,
        first(ts ORDER BY smooth DESC, ts) FILTER (ts >= start_ts) AS inflow_peak_ts,
        median(smooth) FILTER (ts < start_ts) AS base_inflow,
        weighted_avg(date_diff('hour', start_ts, ts), if(is_wet, rain_mm, 0)) AS centre
    FROM (
        SELECT *, rain_mm > 0 AND ts BETWEEN start_ts AND end_ts AS is_wet
        FROM storm_events JOIN hours USING (damcode)
        WHERE ts BETWEEN start_ts - INTERVAL 24 HOUR AND end_ts + INTERVAL 72 HOUR
    )
    GROUP BY damcode, start_ts, rain_peak_ts, rain_total
)
SELECT damcode, start_ts, rain_peak_ts, inflow_peak_ts,
    date_diff('hour', rain_peak_ts, inflow_peak_ts)::INT AS lag_h,
    date_diff('hour', start_ts, inflow_peak_ts) - centre AS lag_centroid_h,
    rain_total, peak_inflow, base_inflow
FROM responses
WHERE peak_inflow >= 1.5 * base_inflow AND peak_inflow >= base_inflow + 5 AND lag_h >= 0
