-- Each incomplete candidate's missing papers before and after the feed.
-- uses: subject_marks
SELECT index_no,
       count(*)::INTEGER AS missing_before,
       (count(*) - count(supplied_at))::INTEGER AS missing_now,
       CASE WHEN missing_now = 0 THEN max(supplied_at) END AS completed_at
FROM (
    SELECT index_no, slot, 1 AS paper FROM subject_marks WHERE part1 IS NULL
    UNION ALL SELECT index_no, slot, 2 FROM subject_marks WHERE part2 IS NULL
)
LEFT JOIN (
    SELECT index_no, slot, paper, min(received_at) AS supplied_at
    FROM mark_entries
    WHERE mark IS NOT NULL
    GROUP BY ALL
) USING (index_no, slot, paper)
GROUP BY index_no
