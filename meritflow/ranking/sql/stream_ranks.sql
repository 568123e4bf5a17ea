-- National and district rank of each candidate with a result.
-- uses: stream_scores
SELECT index_no, stream,
       CASE WHEN ranked AND zscore IS NOT NULL
            THEN rank() OVER (PARTITION BY stream ORDER BY zscore DESC NULLS LAST)
       END AS island_rank,
       CASE WHEN ranked AND zscore IS NOT NULL
            THEN rank() OVER (PARTITION BY stream, district_id_ranking
                              ORDER BY zscore DESC NULLS LAST)
       END AS district_rank
FROM stream_scores
JOIN stream_rules USING (stream)
JOIN students USING (index_no)
