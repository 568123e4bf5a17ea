-- Every field with the text that it stands for.
-- uses: dump_tuples
SELECT *,
       CASE WHEN literal LIKE '''%' THEN coalesce(array_to_string(list_transform(
                regexp_extract_all(literal[2:-2], '(?s)\\.|''''|[^\\'']+'),
                lambda piece: CASE WHEN piece = '\n' THEN chr(10)
                                   WHEN piece = '\r' THEN chr(13)
                                   WHEN piece IN ('\\', '\''', '\"', '''''') THEN piece[2]
                                   ELSE piece END), ''), '')
            WHEN literal <> 'NULL' THEN literal
       END AS decoded
FROM (
    SELECT dump_file, line_no, tuple_no,
           generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields) AS literal
    FROM dump_tuples
)
