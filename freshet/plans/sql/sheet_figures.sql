-- The numbers on every data sheet.
WITH parsed AS (
    SELECT spec_no, damnm, damdgr,
        [
            CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN [
                trim(replace(c, ',', ''), ' ')
                FOR c IN [
                    dgrar, hg, totrsvwtcpcty, planfwal, lowlevel, floodselmttwal, ordtmfwal, nrmltal
                ]
            ]
        ] AS n
    FROM dam_specs
)
SELECT spec_no, damnm, damdgr AS river, n[1] AS basin_km2, n[2] AS height_m, n[3] AS capacity,
    n[4] AS plan_m, n[5] AS low_m, n[6] AS limit_m, n[7] AS normal_m, n[8] AS crest_m
FROM parsed
