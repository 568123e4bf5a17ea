-- The strings that hold an escape or a quote, decoded.
-- uses: dump_fields
SELECT * EXCLUDE (literal)
FROM dump_fields
WHERE literal LIKE '''%' AND regexp_matches(literal[2:-2], '[\\'']')
