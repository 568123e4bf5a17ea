-- Percentile tile and quota grade per student and subject.
-- uses: subject_marks
SELECT index_no, subject, total, tile::INTEGER AS tile,
       CASE WHEN tile IS NULL THEN 'AB'
            WHEN tile <= quota_a THEN 'A'
            WHEN tile <= quota_a + quota_b THEN 'B'
            WHEN tile <= quota_a + quota_b + quota_c THEN 'C'
            WHEN tile <= quota_a + quota_b + quota_c + quota_s THEN 'S'
            ELSE 'W' END AS result
FROM (
    SELECT *,
           CASE WHEN total IS NOT NULL
                THEN ntile(100) OVER (PARTITION BY subject, total IS NULL
                                      ORDER BY total DESC, index_no)
           END AS tile
    FROM subject_marks
)
JOIN subject_rules USING (subject)
