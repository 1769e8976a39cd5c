WITH bursting AS (
    SELECT stn, ts, damcode, round(rain_sum6, 6) AS mm,
        hidx - row_number() OVER (PARTITION BY stn ORDER BY ts) AS spell
    FROM stream_rain_windows JOIN clean_rain_hourly USING (stn, ts)
    WHERE round(rain_sum6, 6) >= 20
)
SELECT stn, min(ts) AS start_ts, max(ts) AS end_ts, first(damcode ORDER BY ts) AS damcode,
    count(*) AS n_hours, max(mm) AS peak_6h_mm, first(ts ORDER BY mm DESC, ts) AS peak_ts
FROM bursting GROUP BY stn, spell
