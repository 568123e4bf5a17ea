-- Every data tuple with its raw fields.
-- uses: dump_tuples
SELECT * EXCLUDE (listed) FROM dump_tuples
