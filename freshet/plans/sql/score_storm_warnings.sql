WITH releases AS (
    SELECT damcode, ts, avg(outflow) OVER (PARTITION BY damcode ORDER BY ts ROWS 2 PRECEDING) AS flow
    FROM clean_dam_hourly
), hours AS (
    SELECT damcode, start_ts, inflow_peak_ts, k::INT AS step, inflow_peak_ts + to_hours(k - 48) AS ts
    FROM storm_reaction_times JOIN dam_thresholds USING (damcode), range(73) steps(k)
    WHERE judgeable
), steps AS (
    SELECT hours.*, flow, if(level_m < plan_m - 1e-9, status, NULL) AS alarm,
        first(flow) OVER (PARTITION BY damcode, start_ts ORDER BY step) AS opening
    FROM hours LEFT JOIN releases USING (damcode, ts)
    LEFT JOIN assess_flood_status USING (damcode, ts)
), raises AS (
    SELECT *,
        min(step) FILTER (step > 0 AND flow >= 1.2 * opening + 10 - 1e-9)
            OVER (PARTITION BY damcode, start_ts) AS raise_step
    FROM steps
), alarms AS (
    SELECT damcode, start_ts, inflow_peak_ts, opening, raise_step,
        min(step) FILTER (step <= raise_step AND alarm IN ('warn', 'danger')) AS first_alarm,
        min(step) FILTER (step <= raise_step AND alarm = 'danger') AS first_danger
    FROM raises GROUP BY ALL
)
SELECT damcode, start_ts, inflow_peak_ts, raise_step,
    CASE WHEN opening IS NULL THEN 'no_data' WHEN raise_step IS NULL THEN 'no_raise'
        WHEN first_alarm = 0 THEN 'alarmed_at_start' WHEN first_alarm > 0 THEN 'warned'
        ELSE 'silent' END AS verdict,
    if(verdict = 'warned', raise_step - first_alarm, NULL) AS lead_h,
    if(verdict = 'warned', raise_step - first_danger, NULL) AS danger_lead_h
FROM alarms
