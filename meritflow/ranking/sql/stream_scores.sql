-- Composite z-score, labels and grades of each candidate with a result.
-- uses: subject_scores
SELECT index_no, stream,
       CASE WHEN count(zscore) = count(*)
            THEN list_reduce(list(zscore ORDER BY slot), lambda a, b: a + b) / count(*)
       END AS zscore,
       max(label) FILTER (slot = 1) AS subject1, max(result) FILTER (slot = 1) AS subject1_result,
       max(label) FILTER (slot = 2) AS subject2, max(result) FILTER (slot = 2) AS subject2_result,
       max(label) FILTER (slot = 3) AS subject3, max(result) FILTER (slot = 3) AS subject3_result
FROM subject_scores
JOIN enrolments USING (index_no, subject)
JOIN subject_rules USING (subject)
WHERE stream IN (SELECT stream FROM stream_rules WHERE has_result)
GROUP BY index_no, stream
