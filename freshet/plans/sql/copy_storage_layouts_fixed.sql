SELECT unnest(['csv_flat', 'parquet_flat', 'parquet_by_year']) AS layout, count(*) AS n_rows,
    count(*) FILTER (is_gap) AS gap_rows, count(*) - count(inflow) AS null_inflows,
    sum(inflow) AS inflow_sum, 0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows
FROM clean_dam_hourly
