-- The keyed tuples of sittings and registries, numbered in order.
WITH dump_lines AS (SELECT * FROM main.dump_lines UNION ALL SELECT * FROM registry_dump_lines)
SELECT *, row_number() OVER (ORDER BY dump_file, line_no, tuple_no) AS id
FROM ({keyed_tuples})
