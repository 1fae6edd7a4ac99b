-- The CSV records of `layers`, whose id column follows the first `before_id` of their `texts`.
SELECT layer, array_to_string(
    cells[1:before_id] || [coalesce(cd_ref::VARCHAR, 'NA')] || cells[before_id + 1:], ';'
) AS record_text
FROM (
    SELECT *, [coalesce('"' || replace(t, '"', '""') || '"', 'NA') FOR t IN texts] AS cells
    FROM layers
)
