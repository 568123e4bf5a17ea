-- The key values that several tuples of a table have, each under a number.
-- uses: all_keyed_tuples
SELECT *, dense_rank() OVER (ORDER BY dump_file, table_name, claim) AS value
FROM (SELECT dump_file, table_name, id, line_no, verb, unnest(claims) AS claim FROM all_keyed_tuples)
QUALIFY count(*) OVER (PARTITION BY dump_file, table_name, claim) > 1
