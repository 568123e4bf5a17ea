-- Each clerk's entries against the stored marks.
-- uses: paper_entries, slot_marks
SELECT clerk_id,
       count(*) AS entries,
       count(mark + stored) AS compared,
       count(*) FILTER (mark <> stored) AS mismatches,
       mismatches / nullif(compared, 0) AS mismatch_rate,
       max(abs(mark - stored)) AS max_difference
FROM (
    SELECT clerk_id, mark, if(paper = 1, part1, part2) AS stored
    FROM paper_entries
    LEFT JOIN slot_marks USING (index_no, slot)
)
GROUP BY clerk_id
