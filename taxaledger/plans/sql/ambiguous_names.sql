SELECT bare_name AS scientific_name,
    count(*) AS name_rows,
    list_sort(list(DISTINCT cd_ref)) AS cd_refs,
    count(DISTINCT protected) AS protected_taxa,
    protected_taxa NOT IN (0, count(DISTINCT cd_ref)) AS protection_differs
FROM {{normalised_names}} t
LEFT JOIN (SELECT DISTINCT cd_ref AS protected FROM {{mainland_protections}}) p
    ON protected = cd_ref
WHERE bare_name IS NOT NULL AND cd_ref IS NOT NULL
GROUP BY bare_name
HAVING count(DISTINCT cd_ref) > 1
