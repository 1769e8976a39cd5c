WITH pairs AS (
    SELECT * FROM (
        SELECT damcode, storage, level_m FROM remove_band_spikes
        UNION ALL SELECT damcode, storage, level_m FROM clean_dam_daily
    ) WHERE storage > 0 AND level_m > 0
), sorted AS (
    SELECT damcode, list_sort(list(storage)) AS s, count(*) - 1 AS top
    FROM pairs GROUP BY damcode HAVING count(*) >= 500
), edges AS (
    SELECT DISTINCT damcode, s[1] AS lowest, unnest([
        s[p // 40 + 1] + coalesce((s[p // 40 + 2] - s[p // 40 + 1]) * (p % 40) / 40, 0)
        FOR p IN [j * top FOR j IN range(41)]
    ]) AS edge
    FROM sorted
), bins AS (
    SELECT p.damcode, (row_number() OVER rising)::INT AS point_no, median(p.storage) AS storage,
        max(median(p.level_m)) OVER rising AS level_m
    FROM pairs p
    ASOF JOIN (SELECT * FROM edges WHERE edge > lowest) e
        ON e.damcode = p.damcode AND p.storage <= edge
    GROUP BY p.damcode, edge
    WINDOW rising AS (PARTITION BY p.damcode ORDER BY edge)
    QUALIFY count(*) OVER (PARTITION BY p.damcode) >= 4
)
SELECT *, false AS is_extension FROM bins
UNION ALL
SELECT z.damcode, z.point_no + 1, 1.35 * z.storage,
    z.level_m + 0.35 * z.storage * (z.level_m - y.level_m) / greatest(z.storage - y.storage, 1e-6),
    true
FROM bins z JOIN bins y ON y.damcode = z.damcode AND y.point_no = z.point_no - 3
QUALIFY z.point_no = max(z.point_no) OVER (PARTITION BY z.damcode)
