WITH bands AS (
    SELECT damcode, quantile_cont(level_m, [0.001, 0.999]) AS l,
        quantile_cont(storage, [0.001, 0.999]) AS s
    FROM clean_dam_hourly GROUP BY damcode
), judged AS (
    SELECT *, 0.2 * (l[2] - l[1]) + 1 AS lm, 0.2 * (s[2] - s[1]) + 1 AS sm,
        (level_m NOT BETWEEN l[1] - lm AND l[2] + lm) IS TRUE AS level_spike,
        (storage NOT BETWEEN s[1] - sm AND s[2] + sm) IS TRUE AS storage_spike
    FROM clean_dam_hourly JOIN bands USING (damcode) WHERE NOT is_gap
)
SELECT damcode, ts, if(level_spike, NULL, level_m) AS level_m,
    if(storage_spike, NULL, storage) AS storage, level_spike, storage_spike
FROM judged
