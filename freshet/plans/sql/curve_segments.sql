-- The straight pieces of every curve; the outer ones reach without end.
SELECT a.damcode, a.storage AS s0, b.storage AS s1, a.level_m AS l0, b.level_m AS l1,
    if(a.point_no = 1, '-inf'::DOUBLE, s0) AS s_after, if(b.is_extension, 'inf', s1) AS s_until,
    if(a.point_no = 1, '-inf'::DOUBLE, l0) AS l_after, if(b.is_extension, 'inf', l1) AS l_until,
    (l1 - l0) / if(s1 = s0, 1, s1 - s0) AS slope,
    (s1 - s0) / if(l1 - l0 < 1e-9, 1, l1 - l0) AS inverse_slope
FROM storage_level_curve a
JOIN storage_level_curve b ON b.damcode = a.damcode AND b.point_no = a.point_no + 1
