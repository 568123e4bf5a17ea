-- What became of each table's tuples.
-- uses: judged_tuples
SELECT dump_file, table_name, n_columns,
       count(line_no) AS tuples,
       coalesce(any_value(cuts), 0) AS cut_lines,
       count(*) FILTER (NOT fits) AS rejected,
       count(*) FILTER (fits AND NOT is_kept) AS superseded,
       count(*) FILTER (is_kept) AS loaded
FROM (SELECT dump_file, table_name, max(column_no) AS n_columns FROM dump_schema GROUP BY ALL)
LEFT JOIN (
    SELECT dump_file, split_part(header, '`', 2) AS table_name, count(*) AS cuts
    FROM data_lines
    WHERE is_cut
    GROUP BY ALL
) USING (dump_file, table_name)
LEFT JOIN judged_tuples USING (dump_file, table_name)
GROUP BY dump_file, table_name, n_columns
