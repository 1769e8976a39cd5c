WITH RECURSIVE picks(pick_no, peak_ts, surge_12h, taken) AS (
    SELECT 0, NULL::TIMESTAMP, NULL::BIGINT, []::TIMESTAMP[]
    UNION ALL
    SELECT pick_no + 1, ts, s.surge_12h, list_append(taken, ts)
    FROM picks JOIN surge_index s ON pick_no < 6 AND year(ts) <= 2025
    WHERE len([
        p FOR p IN taken IF NOT (ts >= p + INTERVAL 240 HOUR OR ts < p - INTERVAL 216 HOUR)
    ]) = 0
    QUALIFY row_number() OVER (ORDER BY s.surge_12h DESC, ts) = 1
)
SELECT strftime(peak_ts, '%Y%m%d') AS scenario_id, peak_ts, surge_12h, pick_no,
    (row_number() OVER (ORDER BY peak_ts))::INT AS time_no
FROM picks WHERE pick_no > 0
