WITH new_list AS {{fauna_national_list}},
old_list AS (
    WITH taxref AS (SELECT * FROM taxref_prev), bdc AS (SELECT * FROM bdc_prev)
    SELECT * FROM {{fauna_national_list}}
)
SELECT * FROM {{list_changes}}
