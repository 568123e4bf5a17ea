-- Subject figures from the merged marks.
-- uses: merge_mark_entries
WITH marks AS (SELECT * FROM merge_mark_entries)
SELECT subject,
       count(total) AS sat,
       avg(total) AS mean,
       CASE WHEN count(DISTINCT total) = 1 THEN 0 ELSE stddev_pop(total) END AS sd,
       count(*) FILTER (result = 'A') AS grade_a,
       count(*) FILTER (result = 'B') AS grade_b,
       count(*) FILTER (result = 'C') AS grade_c,
       count(*) FILTER (result = 'S') AS grade_s,
       count(*) FILTER (result = 'W') AS grade_w,
       count(*) FILTER (result = 'AB') AS absent
FROM subject_rules
LEFT JOIN ({subject_scores}) USING (subject)
GROUP BY subject
