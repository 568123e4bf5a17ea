-- The answer to the default question: physics grades by stream.
-- uses: stream_ranks
SELECT stream, result,
       count(*) AS candidates, avg(total) AS mean_total, min(island_rank) AS best_island_rank
FROM subject_scores
JOIN enrolments USING (index_no, subject)
LEFT JOIN stream_ranks USING (index_no, stream)
WHERE subject = 'physics'
GROUP BY stream, result
