-- Hex fields and bit defaults as signed 64-bit integers.
-- uses: dump_fields, definition_lines
SELECT dump_file, line_no, ordinal::INTEGER AS ordinal, kind, literal,
       (magnitude - if(magnitude >= 1::HUGEINT << 63, 1::HUGEINT << 64, 0))::BIGINT AS int_value,
       shortened
FROM (
    SELECT dump_file, line_no, 'hex' AS kind, literal,
           row_number() OVER (PARTITION BY dump_file, line_no
                              ORDER BY tuple_no, field_no) AS ordinal,
           literal[:18]::UBIGINT::HUGEINT AS magnitude,
           length(literal) > 18 AS shortened
    FROM dump_fields
    WHERE literal SIMILAR TO '0x[0-9a-fA-F]+'
    UNION ALL
    SELECT dump_file, line_no, 'bit', literal, 1,
           ('0b' || right(literal[3:-2], 64))::UBIGINT::HUGEINT,
           length(literal) > 67
    FROM (
        SELECT *, regexp_extract(split_part(line, ' COMMENT ', 1),
                                 '(?i)DEFAULT (b''[01]+'')', 1) AS literal
        FROM definition_lines
    )
    WHERE literal <> ''
)
