SELECT * REPLACE (nullif(codes, '') AS codes) FROM {{national_cells}}
