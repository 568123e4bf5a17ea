-- What becomes of each tuple when all keys are enforced.
-- uses: all_keyed_tuples, key_clashes
SELECT own.dump_file, own.line_no, own.tuple_no, own.table_name,
       CASE WHEN NOT own.fits THEN 'rejected'
            WHEN own.id IN (SELECT id FROM key_clashes WHERE verb = 'INSERT') THEN 'refused'
            WHEN remover.id IS NOT NULL THEN 'displaced'
            ELSE 'loaded' END AS outcome,
       remover.line_no AS by_line_no, remover.tuple_no AS by_tuple_no
FROM all_keyed_tuples AS own
LEFT JOIN (SELECT DISTINCT id, holder FROM key_clashes WHERE verb = 'REPLACE') AS removal
    ON removal.holder = own.id
LEFT JOIN all_keyed_tuples AS remover ON remover.id = removal.id
