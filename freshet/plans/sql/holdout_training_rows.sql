-- How many hours can teach each dam's model of a period and horizon.
WITH aims AS (
    SELECT damcode, horizon_h, year, ts + to_hours(horizon_h) AS ts
    FROM dam_features, (SELECT unnest([3, 6, 9, 12]) AS horizon_h)
    WHERE s3 IS NOT NULL AND year BETWEEN 2020 AND 2025
)
SELECT damcode, horizon_h, if(aims.year <= 2022, '2020-2022', '2023-2025') AS train_years,
    count(s3) AS n
FROM aims JOIN dam_features USING (damcode, ts) GROUP BY ALL
