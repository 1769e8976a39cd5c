-- The gauge and weather rows that have a time, with their measures as the list n.
WITH texts AS (
    SELECT 'rain' AS kind, q_stn, q_damcode, fetched_at, obsrdt AS clock,
        [hourrf, acmtlrf] AS cells, NULL AS rain_flag
    FROM raw_rain_hourly
    UNION ALL
    SELECT 'level', q_stn, q_damcode, fetched_at, obsrdt, [hourwal, flux], NULL
    FROM raw_level_hourly
    UNION ALL
    SELECT 'weather', q_stn, NULL, fetched_at, tm, [rn, ta, hm, ws, dsnw, ts], rnqcflg
    FROM raw_weather_hourly
), split AS (
    SELECT *,
        regexp_extract(clock, '^ *(\d{4}-\d\d-\d\d) (\d\d):\d\d *$', ['day', 'hour']) AS part
    FROM texts
)
SELECT kind, q_stn AS stn, q_damcode AS damcode, fetched_at, cells, rain_flag,
    try_strptime(part.day, '%Y-%m-%d') + to_hours(try_cast(part.hour AS INT)) AS ts,
    [
        CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
        FOR t IN [trim(replace(c, ',', ''), ' ') FOR c IN cells]
    ] AS n,
    part.hour = '24' AS fix_hour24,
    contains(concat(cells[1], cells[2]), ',') AS fix_comma
FROM split
WHERE try_cast(part.hour AS INT) <= 24 AND try_strptime(part.day, '%Y-%m-%d') IS NOT NULL
