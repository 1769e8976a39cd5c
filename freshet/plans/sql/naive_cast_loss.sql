WITH cells AS (
    SELECT unnest(['inflowqy', 'rsvwtqy', 'totdcwtrqy', 'rf']) AS column_name,
        unnest([inflowqy, rsvwtqy, totdcwtrqy, rf]) AS cell
    FROM (SELECT 1) LEFT JOIN raw_dam_hourly ON true
), tried AS (
    SELECT *, [
        regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(t AS DOUBLE)) IS TRUE
        FOR t IN [cell, replace(cell, ',', '')]
    ] AS ok
    FROM cells
)
SELECT column_name, count(cell) AS non_null, count(cell) FILTER (NOT ok[1]) AS naive_lost,
    count(cell) FILTER (NOT ok[1] AND ok[2]) AS rescued,
    count(cell) FILTER (NOT ok[1] AND NOT ok[2]) AS unreadable
FROM tried GROUP BY column_name
