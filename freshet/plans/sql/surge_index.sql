SELECT ts, count(*) AS n_dams, count(*) FILTER (surging) AS n_surging,
    (sum(n_surging) OVER (ORDER BY ts RANGE INTERVAL 11 HOUR PRECEDING))::BIGINT AS surge_12h
FROM hot_dam_hours GROUP BY ts
