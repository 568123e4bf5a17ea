-- Counted marks, one row per slot, with the slot's total.
-- uses: counted_marks
SELECT *,
       CASE WHEN part1 IS NOT NULL OR part2 IS NOT NULL
            THEN (coalesce(part1, 0) + coalesce(part2, 0)) / 2 END AS total
FROM (
    SELECT index_no, 1 AS slot, subject1_part1 AS part1, subject1_part2 AS part2 FROM counted_marks
    UNION ALL SELECT index_no, 2, subject2_part1, subject2_part2 FROM counted_marks
    UNION ALL SELECT index_no, 3, subject3_part1, subject3_part2 FROM counted_marks
)
