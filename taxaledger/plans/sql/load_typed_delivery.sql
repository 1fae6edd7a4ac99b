SELECT file_kind, file_name, line_no, column_name, inferred_type,
    if(inferred_type = 'boolean', try_cast(present AS BOOLEAN), NULL) AS boolean_value,
    if(inferred_type = 'long', try_cast(present AS BIGINT), NULL) AS long_value,
    if(inferred_type = 'double', try_cast(present AS DOUBLE), NULL) AS double_value,
    if(inferred_type = 'string', cleaned[place], NULL) AS string_value
FROM (
    SELECT file_kind, file_name, line_no, column_name, inferred_type, cleaned,
        list_position(header, column_name) AS place,
        nullif(nullif(trim(fields[place], ' '), ''), if(file_kind = 'dep', 'NA', 'null')) AS present
    FROM {{sound_lines}} l JOIN {{infer_delivery_schema}} c USING (file_kind)
)
