SELECT cd_ref, lb_nom, nom_complet, nom_vern, classe, ordre, famille
FROM {{names_of_listed_rank_and_presence}}
WHERE regne = 'Plantae' AND cd_nom = cd_ref
