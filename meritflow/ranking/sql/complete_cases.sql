-- Marks rows with all three totals.
-- uses: slot_marks
SELECT index_no,
       max(total) FILTER (slot = 1) AS subject1_total,
       max(total) FILTER (slot = 2) AS subject2_total,
       max(total) FILTER (slot = 3) AS subject3_total
FROM slot_marks
GROUP BY index_no
HAVING count(total) = 3
