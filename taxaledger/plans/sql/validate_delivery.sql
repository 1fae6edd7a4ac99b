WITH checked AS (
    SELECT file_kind, file_name, header, CASE
        WHEN line_no <= 1 THEN NULL
        WHEN text = '' THEN 'empty'
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) = len(header) THEN 'sound'
        ELSE 'width'
    END AS verdict
    FROM {{split_lines}} l LEFT JOIN {{file_headers}} h USING (file_kind, file_name)
)
SELECT file_kind, file_name,
    count(verdict) AS data_lines,
    count(*) FILTER (verdict = 'empty') AS empty_lines,
    count(*) FILTER (verdict = 'quoting') AS bad_quoting,
    count(*) FILTER (verdict = 'width') AS wrong_width,
    count(*) FILTER (verdict = 'sound') AS sound_lines,
    list_sort([name FOR name IN CASE
        WHEN file_kind = 'taxref' THEN [
            'cd_nom', 'cd_ref', 'regne', 'classe', 'ordre', 'famille', 'group2_inpn',
            'rang', 'fr', 'habitat', 'lb_nom', 'nom_complet', 'nom_vern']
        WHEN file_kind = 'bdc' THEN [
            'cd_ref', 'regne', 'classe', 'group2_inpn',
            'lb_type_statut', 'lb_adm_tr', 'code_statut', 'rq_statut']
        WHEN file_kind = 'dep' THEN ['dep', 'anc_reg', 'reg']
        WHEN file_kind IN ('lrn_n', 'lrn_h', 'lrn_p') THEN ['cd_ref', 'rang', 'statut', 'criteres']
        WHEN file_kind = 'lrr_aura' THEN ['cd_nom', 'lrr', 'lrr_det']
        WHEN file_kind IN ('lrr_aura_birds', 'lrr_paca_birds') THEN [
            'cd_nom', 'lrr_n', 'lrr_n_det', 'lrr_h', 'lrr_h_det', 'lrr_p', 'lrr_p_det']
        ELSE []
    END IF NOT list_contains(coalesce(header, []), name)]) AS missing_columns
FROM checked
GROUP BY file_kind, file_name, header
