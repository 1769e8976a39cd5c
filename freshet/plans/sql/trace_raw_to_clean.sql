SELECT damcode AS q_damcode, q_from, obsrdt, inflowqy, rsvwtqy, ts, c.inflow, c.storage,
    CASE WHEN ts IS NULL THEN 'no_time'
        WHEN [r.inflow_raw, r.outflow, r.storage, r.storage_pct, r.level_m, r.rain_mm]
            IS DISTINCT FROM
            [c.inflow_raw, c.outflow, c.storage, c.storage_pct, c.level_m, c.rain_mm]
            THEN 'superseded'
        WHEN inflow_outlier THEN 'outlier' ELSE 'kept' END AS fate
FROM dam_hourly_rows r LEFT JOIN clean_dam_hourly c USING (damcode, ts)
