WITH parsed AS (
    SELECT q_damcode AS damcode,
        CASE WHEN regexp_full_match(obsryymtde, ' *\d{4}-\d\d-\d\d *')
            THEN try_cast(trim(obsryymtde, ' ') AS DATE) END AS obs_date,
        [
            CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN [
                trim(replace(c, ',', ''), ' ')
                FOR c IN [inflowqy, totdcwtrqy, rsvwtqy, rsvwtrt, lowlevel, prcptqy]
            ]
        ] AS n,
        contains(concat(inflowqy, totdcwtrqy, rsvwtqy, rsvwtrt, lowlevel, prcptqy), ',')
            AS fix_comma
    FROM raw_dam_daily
)
SELECT DISTINCT ON (damcode, obs_date)
    damcode, obs_date, n[1] AS inflow, n[2] AS outflow, n[3] AS storage, n[4] AS storage_pct,
    n[5] AS level_m, n[6] AS rain_mm, coalesce(n[1] <= 0, false) AS inflow_le0, fix_comma,
    year(obs_date)::INT AS year
FROM parsed
WHERE obs_date IS NOT NULL
ORDER BY damcode, obs_date, inflow DESC, outflow DESC, storage DESC, storage_pct DESC,
    level_m DESC, rain_mm DESC, fix_comma DESC
