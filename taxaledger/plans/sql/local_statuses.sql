-- Each local register row, once for every region in which it holds.
SELECT region, current_region, bdc.*
FROM {{current_regions}} r
JOIN {{region_departments}} d USING (region)
JOIN bdc ON CASE
    WHEN lb_type_statut IN ('Protection régionale', 'Liste rouge régionale')
        THEN lb_adm_tr IN (region, current_region)
    WHEN lb_type_statut = 'Protection départementale'
        THEN list_contains(departments, lb_adm_tr)
    WHEN lb_type_statut = 'ZNIEFF Déterminantes'
        THEN lb_adm_tr IN (region, current_region) OR list_contains(departments, lb_adm_tr)
END
