-- Each total against those of the same subject and school.
-- uses: subject_marks, school_keys
SELECT index_no, subject, school_key, total,
       count(*) OVER peers AS group_size,
       CASE WHEN min(total) OVER peers < max(total) OVER peers
            THEN (total - avg(total) OVER peers) / stddev_pop(total) OVER peers END AS zscore,
       rank() OVER (peers ORDER BY total DESC) AS school_rank
FROM subject_marks
JOIN school_keys USING (index_no)
WHERE total IS NOT NULL
WINDOW peers AS (PARTITION BY subject, school_key)
