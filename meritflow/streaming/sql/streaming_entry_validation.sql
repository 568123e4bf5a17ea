-- The verdict on each entry.
-- uses: enrolments
SELECT DISTINCT entry_id, index_no, subject,
       CASE WHEN slot NOT BETWEEN 1 AND 3 OR paper NOT BETWEEN 1 AND 2 THEN 'bad_paper'
            WHEN students.index_no IS NULL THEN 'unknown_student'
            WHEN subject IS NULL THEN 'not_enrolled'
            WHEN mark NOT BETWEEN 0 AND 100 THEN 'out_of_range'
            WHEN mark_entries.centre_id <> students.centre_id THEN 'wrong_centre'
            ELSE 'accepted' END AS status
FROM mark_entries
LEFT JOIN students USING (index_no)
LEFT JOIN enrolments USING (index_no, slot)
