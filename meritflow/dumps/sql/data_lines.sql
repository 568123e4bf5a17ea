-- Lines that hold tuples, each with its statement's header and broken into tokens.
-- uses: visible_lines
SELECT dump_file, line_no,
       last_value(nullif(own_header, '') IGNORE NULLS)
           OVER (PARTITION BY dump_file ORDER BY line_no) AS header,
       regexp_extract_all(line[length(own_header) + 1:],
                          '(?s)''(?:[^''\\]|\\.|'''')*(?:''|\\?$)|[()]|[^\s,;()'']+') AS tokens,
       coalesce(tokens[-1] <> ')', false) AS is_cut
FROM (
    SELECT *, regexp_extract(line, '(?i)^(INSERT|REPLACE) INTO .*?[`)] VALUES') AS own_header
    FROM visible_lines
)
WHERE own_header <> '' OR (line LIKE '(%' AND line NOT LIKE '(PARTITION%')
