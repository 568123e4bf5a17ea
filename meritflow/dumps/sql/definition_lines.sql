-- The indented lines of each table's definition.
-- uses: visible_lines
SELECT *,
       last_value(CASE WHEN line ILIKE 'CREATE TABLE%' THEN split_part(line, '`', 2)
                       WHEN line LIKE ')%' THEN '' END IGNORE NULLS)
           OVER (PARTITION BY dump_file ORDER BY line_no) AS table_name
FROM visible_lines
QUALIFY table_name <> '' AND line LIKE ' %'
