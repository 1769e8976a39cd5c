WITH advised AS (
    SELECT h.*, advised_q, unreleased - 0.0036 * k * advised_q AS eased
    FROM balance_hours h JOIN safe_release USING (damcode, ts)
    WHERE scenario_id = '' AND NOT enough
)
SELECT damcode, ts, level_m, plan_m, release_now, advised_q, list(level ORDER BY k) AS kept_path,
    list(level_m + (l0 + (eased - s0) * slope - on_curve) ORDER BY k) AS advised_path
FROM advised JOIN curve_segments USING (damcode)
WHERE eased > s_after AND eased <= s_until
GROUP BY damcode, ts, level_m, plan_m, release_now, advised_q
