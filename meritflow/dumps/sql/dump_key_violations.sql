-- Key values that are inserted while a row has them.
-- uses: shared_key_values, key_clashes
SELECT dump_file, table_name, claim.is_primary, claim.key_columns, claim.key_values,
       count(*) FILTER (verb = 'INSERT') AS n_inserts,
       count(holder) FILTER (verb = 'INSERT') AS n_refused,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM shared_key_values
LEFT JOIN key_clashes USING (id, verb, value)
GROUP BY ALL
HAVING n_refused > 0
