-- Totals within one mark of a better grade.
-- uses: subject_scores
SELECT index_no, subject, centre_id, total, result,
       CASE result WHEN 'B' THEN 'A' WHEN 'C' THEN 'B' WHEN 'S' THEN 'C' WHEN 'W' THEN 'S'
       END AS next_result,
       CASE result WHEN 'B' THEN cutoff_a WHEN 'C' THEN cutoff_b
                   WHEN 'S' THEN cutoff_c WHEN 'W' THEN cutoff_s END - total AS shortfall
FROM subject_scores
JOIN subject_rules USING (subject)
JOIN students USING (index_no)
WHERE shortfall <= 1
