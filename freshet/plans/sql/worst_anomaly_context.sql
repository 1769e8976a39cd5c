WITH chosen AS (
    SELECT DISTINCT ON (damcode) * FROM persistence_anomaly_episodes
    ORDER BY damcode, abs(worst) DESC, start_ts
)
SELECT damcode, ts, start_ts AS episode_start, ts + INTERVAL 6 HOUR AS target_ts,
    y6 AS actual, s3 AS predicted, flagged
FROM chosen JOIN persistence_residuals USING (damcode)
WHERE ts BETWEEN start_ts - INTERVAL 36 HOUR AND end_ts + INTERVAL 36 HOUR
