-- z-scores among the candidates with both papers.
-- uses: subject_marks
SELECT index_no, subject, total,
       CASE WHEN min(total) OVER peers < max(total) OVER peers
            THEN (total - avg(total) OVER peers) / stddev_pop(total) OVER peers END AS zscore
FROM subject_marks
WHERE part1 IS NOT NULL AND part2 IS NOT NULL
WINDOW peers AS (PARTITION BY subject)
