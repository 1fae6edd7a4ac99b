WITH versions AS (SELECT 1 AS version, * FROM {{fauna_regional_merged_patches}})
SELECT * FROM {{version_report}}
