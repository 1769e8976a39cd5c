WITH summers AS (
    SELECT damcode, row_number() OVER (PARTITION BY damcode ORDER BY ts) AS i,
        coalesce(rain_mm, 0) AS x, inflow
    FROM clean_dam_hourly SEMI JOIN reaction_time_summary USING (damcode)
    WHERE month(ts) BETWEEN 6 AND 9
), known AS (
    SELECT * FROM summers WHERE inflow > 0
), filled AS (
    SELECT h.damcode, h.i,
        CASE WHEN h.inflow > 0 THEN h.inflow
            WHEN h.i - a.i <= 6
            THEN a.inflow + coalesce((b.inflow - a.inflow) * (h.i - a.i) / (b.i - a.i), 0)
            ELSE 0 END AS y
    FROM summers h
    ASOF LEFT JOIN known a ON a.damcode = h.damcode AND h.i > a.i
    ASOF LEFT JOIN known b ON b.damcode = h.damcode AND h.i < b.i
), shifted AS (
    SELECT damcode, k, i + k AS i, x FROM summers, range(49) shifts(k)
), scores AS (
    SELECT damcode, k, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), -1) AS r
    FROM shifted JOIN filled USING (damcode, i) GROUP BY damcode, k
)
SELECT damcode, first(k ORDER BY r DESC, k)::INT AS xcorr_h, max(r) AS best_corr
FROM scores GROUP BY damcode
