-- The correlation of every two papers.
-- uses: report_part_marks
SELECT a.subject || '-' || a.paper AS paper_a,
       b.subject || '-' || b.paper AS paper_b,
       count(*) AS candidates,
       CASE WHEN min(a.mark) < max(a.mark) AND min(b.mark) < max(b.mark)
            THEN corr(a.mark, b.mark) END AS correlation
FROM report_part_marks AS a
JOIN report_part_marks AS b USING (index_no)
WHERE paper_a < paper_b
GROUP BY paper_a, paper_b
