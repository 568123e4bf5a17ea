-- The columns of each dumped table.
-- uses: definition_lines
WITH declared AS (
    SELECT dump_file, table_name, line_no,
           split_part(line, '`', 2) AS column_name,
           lower(regexp_extract(line, '^ *`[^`]*` *(\w+)', 1)) AS kind,
           replace(regexp_extract(line, '^ *`[^`]*` *\w+ *(\([\d, ]*\))', 1), ' ', '') AS digits
    FROM definition_lines
    WHERE trim(line) LIKE '`%'
), primary_keys AS (
    SELECT dump_file, table_name, regexp_extract_all(line, '`([^`]*)`', 1) AS names
    FROM definition_lines
    WHERE trim(line) ILIKE 'PRIMARY KEY%'
)
SELECT dump_file, table_name,
       row_number() OVER (PARTITION BY dump_file, table_name
                          ORDER BY line_no)::INTEGER AS column_no,
       column_name,
       CASE WHEN kind SIMILAR TO '(tiny|small|medium|big)?int|integer|bit' THEN 'bigint'
            WHEN kind IN ('float', 'double', 'real') THEN 'double'
            WHEN kind = 'decimal' THEN 'decimal' || digits
            WHEN kind = 'date' THEN 'date'
            WHEN kind IN ('datetime', 'timestamp') THEN 'timestamp_ntz'
            WHEN kind LIKE '%binary' OR kind LIKE '%blob' THEN 'binary'
            ELSE 'string' END AS target_type,
       coalesce(list_contains(names, column_name), false) AS in_primary_key
FROM declared
LEFT JOIN primary_keys USING (dump_file, table_name)
