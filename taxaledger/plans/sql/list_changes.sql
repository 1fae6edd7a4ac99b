-- The change log between `old_list` and `new_list`.
SELECT if(cd_ref IN (SELECT cd_ref FROM old_list), 'update', 'insert') AS change, *
FROM (SELECT * FROM new_list EXCEPT SELECT * FROM old_list)
UNION ALL
SELECT 'delete', * FROM old_list ANTI JOIN new_list USING (cd_ref)
