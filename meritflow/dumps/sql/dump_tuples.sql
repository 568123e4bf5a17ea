-- The tuples of the complete data lines, with their statement's column list.
-- uses: data_lines
WITH token_rows AS (
    SELECT dump_file, line_no, header,
           unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM data_lines
    WHERE NOT is_cut AND header IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (token = '(')
                  OVER (PARTITION BY dump_file, line_no ORDER BY token_no)::INTEGER AS tuple_no
    FROM token_rows
)
SELECT dump_file, line_no, tuple_no,
       split_part(header, '`', 2) AS table_name,
       upper(split_part(header, ' ', 1)) AS verb,
       coalesce(list(token ORDER BY token_no) FILTER (token NOT IN ('(', ')')), []) AS fields,
       regexp_extract_all(header, '`([^`]*)`', 1)[2:] AS listed
FROM numbered
GROUP BY dump_file, line_no, tuple_no, header
