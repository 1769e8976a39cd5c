-- The p-value integrates the density of t numerically, over the angle whose sine is rho.
WITH scopes AS (
    SELECT * FROM (VALUES ('all', 3), ('dams', 5)) t(scope, least_n)
), ranks AS (
    SELECT scope,
        rank() OVER (PARTITION BY scope ORDER BY median_h)
            + (count(*) OVER (PARTITION BY scope, median_h) - 1) / 2 AS x,
        rank() OVER (PARTITION BY scope ORDER BY basin_km2)
            + (count(*) OVER (PARTITION BY scope, basin_km2) - 1) / 2 AS y
    FROM reaction_time_summary JOIN dam_directory d USING (damcode), scopes
    WHERE basin_km2 <> 0 AND (scope = 'all' OR d.kind = 'dam')
), tests AS (
    SELECT scope, count(x) AS n,
        CASE WHEN n >= least_n AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rho
    FROM scopes LEFT JOIN ranks USING (scope) GROUP BY scope, least_n
), areas AS (
    SELECT *, [
        angle * list_avg([cos(angle * (i + 0.5) / 20000) ** (n - 3) FOR i IN range(20000)])
        FOR angle IN [asin(least(abs(rho), 1)), pi() / 2]
    ] AS area
    FROM tests
)
SELECT scope, n, rho, if(rho IS NULL, NULL, round(1 - area[1] / area[2], 4)) AS p_value FROM areas
