-- The best three per subject, district and medium.
-- uses: subject_marks
SELECT subject, district_id_ranking, medium, index_no, total,
       rank() OVER (PARTITION BY subject, district_id_ranking, medium
                    ORDER BY total DESC) AS prize_rank
FROM subject_marks
JOIN students USING (index_no)
WHERE total IS NOT NULL AND medium IN ('english', 'tamil')
QUALIFY prize_rank <= 3
