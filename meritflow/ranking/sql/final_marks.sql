-- Totals and marks of every index number in the roster or the marks.
-- uses: slot_marks
SELECT index_no, subject1_total, subject2_total, subject3_total, counted_marks.* EXCLUDE (index_no)
FROM (SELECT index_no FROM students UNION SELECT index_no FROM marks)
LEFT JOIN counted_marks USING (index_no)
LEFT JOIN (
    SELECT index_no,
           max(total) FILTER (slot = 1) AS subject1_total,
           max(total) FILTER (slot = 2) AS subject2_total,
           max(total) FILTER (slot = 3) AS subject3_total
    FROM slot_marks
    GROUP BY index_no
) USING (index_no)
