SELECT * FROM dam_features LEFT JOIN upstream_gauge_features USING (damcode, ts)
