-- Grades by cut-off against grades by quota.
-- uses: subject_scores, grade_by_quota
SELECT subject, subject_scores.result AS cutoff_result, grade_by_quota.result AS quota_result,
       count(*) AS candidates,
       min(subject_scores.total) AS min_total,
       max(subject_scores.total) AS max_total
FROM subject_scores
JOIN grade_by_quota USING (index_no, subject)
GROUP BY ALL
