-- The marks table with each paper's latest mark from the table or the feed.
-- uses: stored_papers, counted_marks, paper_entries
WITH latest AS (
    SELECT index_no, 2 * slot + paper - 2 AS place, mark, entered_at
    FROM (
        SELECT index_no, slot, paper, mark, entered_at, entry_id FROM paper_entries
        UNION ALL
        SELECT index_no, slot, paper, mark, entered_on, NULL FROM stored_papers
        SEMI JOIN counted_marks USING (index_no)
    )
    QUALIFY 1 = row_number() OVER (PARTITION BY index_no, slot, paper
                                   ORDER BY entered_at DESC NULLS LAST, entry_id DESC NULLS LAST)
)
SELECT index_no,
       max(mark) FILTER (place = 1) AS subject1_part1,
       max(mark) FILTER (place = 2) AS subject1_part2,
       max(mark) FILTER (place = 3) AS subject2_part1,
       max(mark) FILTER (place = 4) AS subject2_part2,
       max(mark) FILTER (place = 5) AS subject3_part1,
       max(mark) FILTER (place = 6) AS subject3_part2,
       max(entered_at) FILTER (place = 1) AS sub1_p1_datetime,
       max(entered_at) FILTER (place = 2) AS sub1_p2_datetime,
       max(entered_at) FILTER (place = 3) AS sub2_p1_datetime,
       max(entered_at) FILTER (place = 4) AS sub2_p2_datetime,
       max(entered_at) FILTER (place = 5) AS sub3_p1_datetime,
       max(entered_at) FILTER (place = 6) AS sub3_p2_datetime
FROM latest
GROUP BY index_no
