-- The datasets and the service operations that fetch them.
SELECT * FROM (VALUES
    ('dam_hourly', 'hourlist'), ('dam_daily', 'delist'), ('rain_hourly', 'hourrflist'),
    ('level_hourly', 'hourwallist'), ('weather_hourly', 'getWthrDataList')
) t(dataset, op)
