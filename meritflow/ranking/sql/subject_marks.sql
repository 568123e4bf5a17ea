-- Marks per student and subject taken.
-- uses: enrolments, slot_marks
SELECT index_no, subject, slot, part1, part2, total
FROM enrolments
LEFT JOIN slot_marks USING (index_no, slot)
