WITH plant_rows AS (SELECT * FROM bdc WHERE regne = 'Plantae'),
repeated AS (
    SELECT region, cd_ref,
        string_agg(label, ', ' ORDER BY lb_adm_tr) AS pd,
        string_agg(remarks, ', ' ORDER BY lb_adm_tr) AS pd_det
    FROM (
        WITH bdc AS (SELECT * FROM plant_rows)
        SELECT *, unnest(range(status_rows)) FROM {{labels_per_department}}
    )
    GROUP BY ALL
)
SELECT t.* REPLACE (r.pd AS pd, r.pd_det AS pd_det)
FROM {{flora_regional_statuses}} t
LEFT JOIN repeated r ON r.region = t.region AND r.cd_ref IS NOT DISTINCT FROM t.cd_ref
