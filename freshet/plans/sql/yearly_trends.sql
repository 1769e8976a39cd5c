-- Kendall's test and the Theil-Sen slope of the yearly index figures and of each dam's peaks.
-- orderings holds, per length, the share of permutations with 0, 1, 2, ... inverted pairs.
WITH RECURSIVE points AS (
    SELECT 'index' AS family, unnest(['flood_index', 'median_rain', 'mean_heavy_days']) AS name,
        year, round(unnest([flood_index, median_rain, mean_heavy_days]), 9) AS v
    FROM (SELECT 1) LEFT JOIN flood_index_by_year ON true
    UNION ALL
    SELECT 'dam', damcode, year, max_inflow FROM annual_flood_summary WHERE long_record
), orderings(n_years, shares) AS (
    SELECT 1, [1::DOUBLE]
    UNION ALL
    SELECT n_years + 1, [
        list_sum(shares[greatest(k - n_years, 1):k]) / (n_years + 1)
        FOR k IN generate_series(1, len(shares) + n_years)
    ]
    FROM orderings WHERE n_years < 40
), series AS (
    SELECT family, name, count(v) AS n_years,
        first(year ORDER BY v DESC, year) FILTER (v IS NOT NULL) AS top_year,
        list_sum([t * (t - 1) * (2 * t + 5) FOR t IN map_values(histogram(v))]) AS ties
    FROM points GROUP BY family, name
), pairs AS (
    SELECT family, name, count(*) AS total, count(*) FILTER (b.v > a.v) AS up,
        count(*) FILTER (b.v < a.v) AS down,
        median((b.v - a.v) / (b.year - a.year)) AS slope_per_year
    FROM points a JOIN points b USING (family, name)
    WHERE a.year < b.year AND a.v + b.v IS NOT NULL GROUP BY family, name
), scored AS (
    SELECT *,
        if(n_years >= 3 AND up + down > 0, (up - down) / sqrt(total * (up + down)), NULL) AS tau,
        abs(up - down) / sqrt((n_years * (n_years - 1) * (2 * n_years + 5) - ties) / 18) AS z
    FROM series LEFT JOIN pairs USING (family, name) LEFT JOIN orderings USING (n_years)
)
SELECT family, name, n_years, tau, slope_per_year, top_year,
    CASE WHEN tau IS NULL THEN NULL
        WHEN ties = 0 THEN least(1, 2 * list_sum(shares[:least(up, down) + 1]))
        ELSE 1 - sqrt(2 / pi()) * z
            * list_avg([exp(-0.5 * (z * (i + 0.5) / 5000) ** 2) FOR i IN range(5000)])
    END AS p
FROM scored
