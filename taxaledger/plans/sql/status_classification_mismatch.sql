SELECT *, count(*) AS status_rows
FROM (
    SELECT b.cd_ref,
        unnest(['regne', 'classe', 'group2_inpn']) AS column_name,
        unnest([b.regne, b.classe, b.group2_inpn]) AS register_value,
        unnest([t.regne, t.classe, t.group2_inpn]) AS taxonomy_value
    FROM bdc b JOIN taxref t ON cd_nom = b.cd_ref
)
WHERE register_value IS DISTINCT FROM taxonomy_value
GROUP BY ALL
