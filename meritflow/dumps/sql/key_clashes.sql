-- Each tuple with the present rows that it meets, going through a table's tuples one by one.
-- uses: shared_key_values
WITH RECURSIVE writes AS MATERIALIZED (
    SELECT dump_file, table_name, id, verb, list(value) AS wanted,
           row_number() OVER (PARTITION BY dump_file, table_name ORDER BY id) AS step
    FROM shared_key_values
    GROUP BY dump_file, table_name, id, verb
), states AS (
    SELECT dump_file, table_name, step, id, verb,
           []::STRUCT(value BIGINT, holder BIGINT)[] AS met, met AS held
    FROM writes
    WHERE step = 1
    UNION ALL
    SELECT dump_file, table_name, step + 1, id, verb, met,
           CASE WHEN verb = 'INSERT' AND len(met) > 0 THEN held
                ELSE [h FOR h IN held IF NOT list_contains(holders, h.holder)]
                     || [struct_pack(value := v, holder := id) FOR v IN wanted] END
    FROM (
        SELECT *, [m.holder FOR m IN met] AS holders
        FROM (
            SELECT writes.*, held, [h FOR h IN held IF list_contains(wanted, h.value)] AS met
            FROM states
            JOIN writes USING (dump_file, table_name, step)
        )
    )
)
SELECT id, verb, unnest(met, recursive := true) FROM states
