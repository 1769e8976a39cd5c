WITH flagged AS (
    SELECT *, rain_flag IS NOT DISTINCT FROM '9' AS rain_missing,
        concat(cells[1], rain_flag) = '' AS rain_blank_zero
    FROM station_rows WHERE kind = 'weather'
)
SELECT DISTINCT ON (stn, ts)
    stn, ts, date_diff('hour', TIMESTAMP '2006-01-01', ts)::INT AS hidx,
    CASE WHEN rain_missing THEN NULL WHEN rain_blank_zero THEN 0 ELSE n[1] END AS rain_mm,
    rain_missing, rain_blank_zero, n[2] AS temp_c, n[3] AS humidity, n[4] AS wind_ms,
    n[5] AS snow_cm, n[6] AS ground_temp_c, year(ts)::INT AS year
FROM flagged
ORDER BY stn, ts, fetched_at DESC, rain_mm DESC, temp_c DESC, humidity DESC, wind_ms DESC,
    snow_cm DESC, ground_temp_c DESC, rain_missing DESC, rain_blank_zero DESC
