-- Mean and population deviation of each subject's totals.
-- uses: subject_marks
SELECT subject,
       count(index_no) AS enrolled,
       count(total) AS sat,
       avg(total) AS mean,
       CASE WHEN count(DISTINCT total) = 1 THEN 0 ELSE stddev_pop(total) END AS sd
FROM subject_rules
LEFT JOIN subject_marks USING (subject)
GROUP BY subject
