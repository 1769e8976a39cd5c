WITH readings AS (
    SELECT 'rain_hourly' AS dataset, stn, ts, hidx, rain_mm AS measure FROM clean_rain_hourly
    UNION ALL SELECT 'level_hourly', stn, ts, hidx, level_m FROM clean_level_hourly
    UNION ALL SELECT 'weather_hourly', stn, ts, hidx, rain_mm FROM clean_weather_hourly
), steps AS (
    SELECT *, lead(hidx) OVER (PARTITION BY dataset, stn ORDER BY ts) - hidx AS step FROM readings
)
SELECT dataset, stn, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
    max(hidx) - min(hidx) + 1 - n_rows AS gap_hours, count(*) FILTER (step > 1) AS outages,
    coalesce(max(step) - 1, 0)::BIGINT AS longest_outage_h,
    n_rows - count(measure) AS null_readings
FROM steps GROUP BY dataset, stn
