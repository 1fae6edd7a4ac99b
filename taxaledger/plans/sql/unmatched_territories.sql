WITH valid AS {{valid_territories}},
unmatched AS (
    SELECT lb_type_statut, lb_adm_tr, count(*) AS status_rows, count(DISTINCT cd_ref) AS taxa
    FROM bdc ANTI JOIN valid USING (lb_type_statut, lb_adm_tr)
    WHERE lb_type_statut IN ('Protection régionale', 'Liste rouge régionale',
        'Protection départementale', 'ZNIEFF Déterminantes')
    GROUP BY ALL
)
SELECT u.*, min(v.lb_adm_tr) AS suggestion
FROM unmatched u
LEFT JOIN valid v ON v.lb_type_statut = u.lb_type_statut
    AND nullif(regexp_replace(lower(strip_accents(v.lb_adm_tr)), '[^a-z0-9]', '', 'g'), '')
        = regexp_replace(lower(strip_accents(u.lb_adm_tr)), '[^a-z0-9]', '', 'g')
GROUP BY ALL
