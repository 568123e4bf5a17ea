-- The scripts with the lowest tickets of the draw named audit.
-- uses: report_part_marks
SELECT subject, paper, centre_id, index_no, mark, count(*) OVER peers AS scripts
FROM report_part_marks
JOIN students USING (index_no)
WINDOW peers AS (PARTITION BY subject, paper, centre_id)
QUALIFY row_number() OVER (peers ORDER BY sha256(concat_ws(':', 'audit', index_no, subject, paper)))
        <= ceil(scripts / 50)
