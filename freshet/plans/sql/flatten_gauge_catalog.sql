WITH entries AS (
    SELECT 'rain' AS kind, q_damcode AS damcode, e.excllncobsrvtcode AS stn, e.obsrvtnm
    FROM gauge_catalog, unnest(rain_gauges) t(e)
    UNION ALL
    SELECT 'level', q_damcode, e.walobsrvtcode, e.obsrvtnm
    FROM gauge_catalog, unnest(level_gauges) t(e)
)
SELECT kind, damcode, stn, min(obsrvtnm) AS gauge_name,
    bool_or(bool_or(contains(obsrvtnm, '시험'))) OVER (PARTITION BY kind, stn) IS TRUE AS is_test
FROM entries WHERE stn IS NOT NULL GROUP BY kind, damcode, stn
