-- The total at which each grade's share is reached.
-- uses: subject_marks, grade_shares
SELECT subject, grade, share, sat, total AS cutoff, reached
FROM (
    SELECT subject, total,
           count(*) OVER (PARTITION BY subject) AS sat,
           count(*) OVER (PARTITION BY subject ORDER BY total DESC) AS reached,
           row_number() OVER (PARTITION BY subject ORDER BY total DESC) AS place
    FROM subject_marks
    WHERE total IS NOT NULL
)
JOIN grade_shares USING (subject)
WHERE place = ceil(sat * share / 100)
