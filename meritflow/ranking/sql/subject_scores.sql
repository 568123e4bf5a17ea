-- z-score and grade per student and subject.
-- uses: subject_stats
SELECT index_no, subject, total,
       (total - mean) / nullif(sd, 0) AS zscore,
       CASE WHEN total >= cutoff_a THEN 'A'
            WHEN total >= cutoff_b THEN 'B'
            WHEN total >= cutoff_c THEN 'C'
            WHEN total >= cutoff_s THEN 'S'
            WHEN total >= cutoff_w THEN 'W'
            ELSE 'AB' END AS result
FROM subject_marks
JOIN subject_stats USING (subject)
JOIN subject_rules USING (subject)
