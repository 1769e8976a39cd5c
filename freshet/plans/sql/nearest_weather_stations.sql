WITH pairs AS (
    SELECT damcode, stnid,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(s.lat - d.lat) / 2) ** 2
            + cos(radians(d.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - d.lon) / 2) ** 2
        ))) AS distance_km
    FROM dam_codes d, weather_stations s
    WHERE abs(d.lat) <= 90 AND abs(d.lon) <= 180 AND abs(s.lat) <= 90 AND abs(s.lon) <= 180
)
SELECT damcode,
    (row_number() OVER (PARTITION BY damcode ORDER BY distance_km, stnid))::INT AS near_rank,
    stnid, distance_km
FROM pairs QUALIFY near_rank <= 3
