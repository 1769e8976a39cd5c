WITH numbered AS (
    SELECT *, count(*) FILTER (NOT flagged) OVER (PARTITION BY damcode ORDER BY ts) AS episode
    FROM persistence_residuals
)
SELECT damcode, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours,
    first(residual ORDER BY abs(residual) DESC, ts) AS worst, threshold
FROM numbered WHERE flagged GROUP BY damcode, threshold, episode
