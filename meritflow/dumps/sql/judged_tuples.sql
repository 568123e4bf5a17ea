-- Each tuple with its column names, whether they fit, and its place among those with its key.
-- uses: dump_tuples, dump_schema
WITH named AS (
    SELECT *,
           if(len(listed) > 0, listed, declared) AS names,
           len(fields) = len(names) AS fits,
           if(key_names IS NULL, [line_no::VARCHAR, tuple_no::VARCHAR],
              list_transform(key_names, lambda name: fields[list_position(
                  if(len(listed) > 0, listed, declared), name)])) AS key_values
    FROM dump_tuples
    JOIN (
        SELECT dump_file, table_name,
               list(column_name ORDER BY column_no) AS declared,
               list(column_name ORDER BY column_no) FILTER (in_primary_key) AS key_names
        FROM dump_schema
        GROUP BY ALL
    ) USING (dump_file, table_name)
)
SELECT dump_file, table_name, line_no, tuple_no, names, fits,
       count(*) OVER rivals AS n_versions,
       fits AND 1 = row_number() OVER (rivals ORDER BY
           CASE WHEN verb = 'REPLACE' THEN [line_no, tuple_no] END DESC NULLS LAST,
           line_no, tuple_no) AS is_kept
FROM named
WINDOW rivals AS (PARTITION BY dump_file, table_name, fits, key_values)
