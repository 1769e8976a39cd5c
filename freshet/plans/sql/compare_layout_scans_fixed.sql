WITH answers AS (
    SELECT 'month_mean' AS question, 1::BIGINT AS result_rows, avg(inflow) AS answer
    FROM clean_dam_hourly WHERE strftime(ts, '%Y-%m') = '2023-07'
    UNION ALL
    SELECT 'dam_year', count(*), sum(avg_inflow) + sum(max_inflow) FROM yearly_inflow_stats
)
SELECT unnest(['csv_flat', 'parquet_flat', 'parquet_by_year']) AS layout, * FROM answers
