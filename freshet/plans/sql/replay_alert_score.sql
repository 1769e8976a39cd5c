WITH outcomes AS (
    SELECT scope,
        count(*) FILTER (outcome = 'gap') AS gap, count(*) FILTER (outcome = 'already') AS already,
        count(*) FILTER (outcome = 'tp') AS tp, count(*) FILTER (outcome = 'fp') AS fp,
        count(*) FILTER (outcome = 'fn') AS fn, count(*) FILTER (outcome = 'tn') AS tn,
        count(*) FILTER (outcome = 'fp' AND kind = 'pond') AS fp_pond,
        count(*) FILTER (outcome = 'fp' AND kind = 'dam') AS fp_dam,
        count(*) FILTER (outcome = 'fp' AND kind = 'dam' AND acted) AS fp_dam_acted,
        count(acted) FILTER (status = 'danger') AS n_danger,
        count(*) FILTER (status = 'danger' AND acted) AS danger_acted,
        count(acted) FILTER (status = 'ok') AS n_ok,
        count(*) FILTER (status = 'ok' AND acted) AS ok_acted
    FROM replay_scopes LEFT JOIN replay_steps ON scope IN (scenario_id, 'all') GROUP BY scope
), leads AS (
    SELECT scope, count(verdict) AS operator_raises, count(lead_h) AS warned_first,
        count(*) FILTER (verdict = 'silent') AS silent, count(danger_lead_h) AS danger_first,
        median(lead_h) AS median_lead_h, median(danger_lead_h) AS median_danger_lead_h
    FROM replay_scopes LEFT JOIN warning_lead_times ON scope IN (scenario_id, 'all') GROUP BY scope
)
SELECT scope AS scenario_id, * EXCLUDE (scope) FROM outcomes JOIN leads USING (scope)
