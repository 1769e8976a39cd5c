-- One row for each of the twelve hours after every state.
WITH knots AS (
    SELECT *, [inflow_now] || [greatest(0, s3 + s3_d3 * j) FOR j IN [1, 2, 3, 4]] AS knot
    FROM balance_states
), inflows AS (
    SELECT * EXCLUDE (knot),
        knot[k // 3 + 1] + coalesce((knot[k // 3 + 2] - knot[k // 3 + 1]) * (k % 3) / 3, 0)
            AS inflow
    FROM knots, range(1, 13) hours(k)
), volumes AS (
    SELECT *,
        storage + 0.0036 * sum(inflow) OVER (PARTITION BY scenario_id, damcode, ts ORDER BY k)
            AS unreleased,
        unreleased - 0.0036 * k * release_now AS volume
    FROM inflows
)
SELECT volumes.*, level_m + (l0 + (volume - s0) * slope - on_curve) AS level
FROM volumes JOIN curve_segments USING (damcode)
WHERE volume > s_after AND volume <= s_until
