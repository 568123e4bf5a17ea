-- Expected and entered marks per centre and paper.
-- uses: stored_papers, enrolments
SELECT centre_id, subject, paper,
       count(DISTINCT index_no) AS expected,
       count(DISTINCT index_no) FILTER (mark IS NOT NULL) AS entered,
       min(entered_on) FILTER (mark IS NOT NULL) AS first_entered_on,
       max(entered_on) FILTER (mark IS NOT NULL) AS last_entered_on
FROM (SELECT *, unnest([1, 2]) AS paper FROM enrolments)
JOIN students USING (index_no)
LEFT JOIN stored_papers USING (index_no, slot, paper)
GROUP BY ALL
