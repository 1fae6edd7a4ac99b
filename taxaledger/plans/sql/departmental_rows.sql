SELECT bdc.ord, cd_ref, lb_adm_tr, anc_reg, reg
FROM bdc LEFT JOIN dep d ON lb_adm_tr = d.dep
WHERE lb_type_statut = 'Protection départementale'
