SELECT ord, coalesce(length(rq_statut), 0) > 0 AS has_remark FROM bdc
