-- The faults of each candidate's marks rows.
-- uses: stored_papers, enrolments, counted_marks
WITH present AS (
    SELECT *, format('subject{}_part{}', slot, paper) AS column_name
    FROM stored_papers
    WHERE mark IS NOT NULL
)
SELECT index_no, 'index_no' AS column_name, 'orphan' AS problem
FROM marks ANTI JOIN students USING (index_no)
UNION SELECT index_no, 'index_no', 'conflict' FROM marks ANTI JOIN counted_marks USING (index_no)
UNION SELECT index_no, column_name, 'out_of_range' FROM present WHERE mark NOT BETWEEN 0 AND 100
UNION SELECT index_no, column_name, 'no_entry_time' FROM present WHERE entered_on IS NULL
UNION SELECT index_no, column_name, 'lone_paper' FROM present WHERE other_mark IS NULL
UNION SELECT index_no, column_name, 'unused_slot'
FROM present ANTI JOIN enrolments USING (index_no, slot)
WHERE index_no IN (SELECT index_no FROM enrolments)
