SELECT DISTINCT ON (damcode) damcode, d.damnm,
    CASE WHEN d.damnm LIKE '%보' THEN 'weir' WHEN d.damnm LIKE '%조정지%' THEN 'pond'
        WHEN d.damnm LIKE '%하굿둑%' THEN 'barrage' ELSE 'dam' END AS kind,
    kind IN ('dam', 'pond') AS judgeable,
    CASE WHEN damcode[1] BETWEEN '1' AND '5' THEN damcode[1] ELSE 'other' END AS basin,
    spec_no, river, basin_km2, height_m, capacity
FROM dam_codes d
LEFT JOIN sheet_figures s
    ON regexp_replace(d.damnm, '\([^)]*\)|댐|[\pZ\t-\r\x85]', '', 'g')
     = regexp_replace(s.damnm, '\([^)]*\)|댐|[\pZ\t-\r\x85]', '', 'g')
ORDER BY damcode, spec_no DESC
