-- Each tuple with its converted values of the primary and unique keys in which it has no null.
-- uses: judged_tuples, dump_fields
WITH declared_keys AS (
    SELECT DISTINCT dump_file, table_name,
           trim(line) ILIKE 'PRIMARY%' AS is_primary,
           regexp_extract_all(line[strpos(line, ' (`'):], '`([^`]*)`', 1) AS key_columns
    FROM definition_lines
    WHERE trim(line) ILIKE 'PRIMARY KEY%' OR trim(line) ILIKE 'UNIQUE%'
), converted AS (
    SELECT dump_file, table_name, line_no, tuple_no,
           map(list(column_name ORDER BY field_no),
               list(if(target_type = 'bigint', try_cast(decoded AS BIGINT)::VARCHAR, decoded)
                    ORDER BY field_no)) AS cell
    FROM judged_tuples
    JOIN dump_fields USING (dump_file, line_no, tuple_no)
    JOIN dump_schema USING (dump_file, table_name)
    WHERE fits AND column_name = names[field_no]
    GROUP BY dump_file, table_name, line_no, tuple_no
), claimed AS (
    SELECT dump_file, line_no, tuple_no,
           list(struct_pack(is_primary, key_columns, key_values)) AS claims
    FROM (
        SELECT *, list_transform(key_columns, lambda name: cell[name]) AS key_values
        FROM converted
        JOIN declared_keys USING (dump_file, table_name)
    )
    WHERE list_count(key_values) = len(key_columns)
    GROUP BY ALL
)
SELECT dump_file, table_name, line_no, tuple_no, verb, fits, claims
FROM judged_tuples
JOIN dump_tuples USING (dump_file, table_name, line_no, tuple_no)
LEFT JOIN claimed USING (dump_file, line_no, tuple_no)
