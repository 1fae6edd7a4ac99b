SELECT regne, cd_ref,
    max(codes) FILTER (lb_type_statut = 'Protection nationale') AS pn,
    max(remarks) FILTER (lb_type_statut = 'Protection nationale') AS pn_det,
    max(codes) FILTER (lb_type_statut = 'Liste rouge nationale') AS lrn,
    max(remarks) FILTER (lb_type_statut = 'Liste rouge nationale') AS lrn_det,
    max(codes) FILTER (lb_type_statut = 'Directive Habitat') AS dh,
    max(remarks) FILTER (lb_type_statut = 'Directive Habitat') AS dh_det,
    max(codes) FILTER (lb_type_statut = 'Directive Oiseaux') AS "do",
    max(remarks) FILTER (lb_type_statut = 'Directive Oiseaux') AS do_det
FROM {{national_cells}}
GROUP BY ALL
