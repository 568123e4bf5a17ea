-- Ranks of the maths stream beside score and district id.
-- uses: student_results
SELECT index_no, island_rank, district_rank, zscore, district_id_ranking
FROM student_results
WHERE stream = 'MATHS'
