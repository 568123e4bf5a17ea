-- Dump lines outside triggers and view stubs.
SELECT dump_file, line_no, line
FROM dump_lines
WINDOW earlier AS (PARTITION BY dump_file ORDER BY line_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY last_value(CASE WHEN line LIKE '%END */;;' THEN false
                        WHEN line LIKE '/*%CREATE%TRIGGER%' THEN true
                   END IGNORE NULLS) OVER earlier IS NOT true
    AND last_value(CASE WHEN line LIKE ')%' THEN false
                        WHEN line LIKE '/*%CREATE TABLE%' THEN true
                   END IGNORE NULLS) OVER earlier IS NOT true
