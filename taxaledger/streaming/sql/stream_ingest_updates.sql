SELECT DISTINCT update_id,
    CASE
        WHEN issued_at IS NULL THEN 'no_time'
        WHEN coalesce(change_kind, '') NOT IN ('set', 'withdraw') THEN 'bad_kind'
        WHEN u.cd_ref IS NULL OR coalesce(lb_type_statut, '') = '' OR coalesce(lb_adm_tr, '') = ''
            THEN 'no_key'
        WHEN t.cd_ref IS NULL THEN 'unknown_taxon'
        ELSE 'ok'
    END AS verdict,
    if(verdict = 'ok', t.cd_ref, NULL) AS accepted_id,
    if(verdict = 'ok', t.regne, NULL) AS regne,
    epoch_us(received_at) - epoch_us(issued_at) > 86400000000 AS late
FROM status_updates u LEFT JOIN taxref t ON cd_nom = u.cd_ref
