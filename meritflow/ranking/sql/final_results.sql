-- The results table.
-- uses: stream_ranks
SELECT stream_scores.* EXCLUDE (stream), island_rank, district_rank
FROM stream_scores
JOIN stream_ranks USING (index_no)
