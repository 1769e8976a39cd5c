-- Every raw hourly dam row with its time and numbers; ts is null where the time is unreadable.
WITH split AS (
    SELECT *,
        regexp_extract(trim(obsrdt, ' '), '^(\d\d-\d\d) (\d\d?)시$', ['day', 'hour']) AS part,
        [
            CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN [
                trim(replace(c, ',', ''), ' ')
                FOR c IN [inflowqy, totdcwtrqy, rsvwtqy, rsvwtrt, lowlevel, rf]
            ]
        ] AS n
    FROM raw_dam_hourly
)
SELECT q_damcode AS damcode, q_from, obsrdt, inflowqy, rsvwtqy, fetched_at,
    CASE WHEN try_cast(part.hour AS INT) <= 24 AND regexp_full_match(q_from[:4], '\d{4}') THEN
        try_strptime(q_from[:4] || '-' || part.day, '%Y-%m-%d')
            + to_hours(try_cast(part.hour AS INT))
    END AS ts,
    n[1] AS inflow_raw, n[2] AS outflow, n[3] AS storage, n[4] AS storage_pct,
    n[5] AS level_m, n[6] AS rain_mm,
    part.hour = '24' AS fix_hour24,
    contains(concat(inflowqy, totdcwtrqy, rsvwtqy, rsvwtrt, lowlevel, rf), ',') AS fix_comma
FROM split
