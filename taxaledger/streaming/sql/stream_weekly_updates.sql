SELECT date_trunc('week', make_timestamp(epoch_us(issued_at)))::DATE AS week_start, lb_type_statut,
    count(*) FILTER (change_kind = 'set') AS set_count,
    count(*) FILTER (change_kind = 'withdraw') AS withdraw_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400000000) AS late_count
FROM {{valid_notices}}
GROUP BY ALL
