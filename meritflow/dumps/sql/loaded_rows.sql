-- The surviving tuples, each as a map from column name to text.
-- uses: judged_tuples, dump_fields
SELECT dump_file, table_name, line_no, n_versions,
       map(names, list(decoded ORDER BY field_no)) AS cell
FROM judged_tuples
JOIN dump_fields USING (dump_file, line_no, tuple_no)
WHERE is_kept
GROUP BY dump_file, table_name, line_no, tuple_no, n_versions, names
