WITH futures AS (
    SELECT damcode, ts, count(level_m) OVER ahead AS seen, max(level_m) OVER ahead AS highest
    FROM remove_band_spikes
    WINDOW ahead AS (
        PARTITION BY damcode ORDER BY ts
        RANGE BETWEEN INTERVAL 1 HOUR FOLLOWING AND INTERVAL 12 HOUR FOLLOWING
    )
), outcomes AS (
    SELECT damcode, year(ts)::INT AS year,
        CASE WHEN seen < 12 THEN 'gap' WHEN level_m >= plan_m THEN 'already'
            WHEN status = 'danger' THEN if(highest >= plan_m, 'tp', 'fp')
            ELSE if(highest >= plan_m, 'fn', 'tn') END AS o
    FROM assess_flood_status JOIN futures USING (damcode, ts)
)
SELECT damcode, year,
    count(*) FILTER (o = 'gap') AS gap, count(*) FILTER (o = 'already') AS already,
    count(*) FILTER (o = 'tp') AS tp, count(*) FILTER (o = 'fp') AS fp,
    count(*) FILTER (o = 'fn') AS fn, count(*) FILTER (o = 'tn') AS tn,
    tp / nullif(tp + fp, 0) AS hit_rate, tp / nullif(tp + fn, 0) AS catch_rate
FROM outcomes GROUP BY damcode, year
