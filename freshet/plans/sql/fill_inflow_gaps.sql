WITH known AS (
    SELECT damcode, hidx, inflow FROM clean_dam_hourly WHERE inflow > 0
), placed AS (
    SELECT h.damcode, h.ts, a.inflow AS earlier,
        a.inflow + (b.inflow - a.inflow) * (h.hidx - a.hidx) / (b.hidx - a.hidx) AS on_line,
        CASE WHEN h.inflow > 0 THEN 'observed' WHEN (h.hidx - a.hidx <= 6) IS NOT TRUE THEN 'zero'
            WHEN b.hidx IS NULL THEN 'carried' ELSE 'line' END AS fill_kind
    FROM clean_dam_hourly h
    ASOF LEFT JOIN known a ON a.damcode = h.damcode AND h.hidx > a.hidx
    ASOF LEFT JOIN known b ON b.damcode = h.damcode AND h.hidx <= b.hidx
)
SELECT damcode, ts,
    CASE fill_kind WHEN 'observed' THEN inflow WHEN 'line' THEN on_line
        WHEN 'carried' THEN earlier ELSE 0 END AS inflow_filled,
    fill_kind
FROM placed JOIN clean_dam_hourly USING (damcode, ts)
