WITH levels AS (
    SELECT damcode, quantile_cont(level_m, 0.95) AS usual_high
    FROM remove_band_spikes GROUP BY damcode
), releases AS (
    SELECT damcode, max(outflow) AS max_outflow FROM (
        SELECT damcode, outflow FROM clean_dam_hourly
        UNION ALL SELECT damcode, outflow FROM clean_dam_daily
    ) GROUP BY damcode
), sheets AS (
    SELECT d.*, plan_m, limit_m, normal_m, crest_m, if(low_m <> 0, low_m, c.level_m) AS lowest
    FROM dam_directory d JOIN sheet_figures USING (spec_no)
    JOIN storage_level_curve c ON c.damcode = d.damcode AND point_no = 1
)
SELECT damcode, damnm, kind, judgeable, basin, river, plan_m, lowest AS low_m,
    if(limit_m > lowest AND limit_m <= plan_m, limit_m, NULL) AS limit_m,
    if(normal_m > lowest AND normal_m <= plan_m, normal_m, NULL) AS normal_m,
    crest_m, max_outflow
FROM sheets JOIN levels USING (damcode) JOIN releases USING (damcode)
WHERE coalesce(usual_high, plan_m) <= plan_m + 0.5
