-- The one reading kept for each gauge and hour, and the rows that it was chosen from.
SELECT r.*, min(fetched_at) OVER copies AS first_fetched_at, count(*) OVER copies AS n_received
FROM station_rows r
ANTI JOIN flatten_gauge_catalog g ON g.is_test AND g.kind = r.kind AND g.stn = r.stn
WHERE kind <> 'weather'
WINDOW copies AS (PARTITION BY kind, stn, ts)
QUALIFY row_number() OVER (
    PARTITION BY kind, stn, ts
    ORDER BY damcode, fetched_at DESC, n[1] DESC, n[2] DESC, fix_hour24 DESC, fix_comma DESC
) = 1
