SELECT (row_number() OVER (ORDER BY inflow_raw DESC, damcode, ts))::INT AS place,
    damcode, ts, inflow_raw
FROM clean_dam_hourly WHERE inflow_outlier QUALIFY place <= 20
