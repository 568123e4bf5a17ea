-- The numbered merit list.
-- uses: stream_ranks
SELECT index_no, stream,
       row_number() OVER (ORDER BY stream, island_rank NULLS LAST, index_no) AS list_no,
       row_number() OVER (PARTITION BY stream
                          ORDER BY island_rank NULLS LAST, index_no) AS stream_no,
       coalesce(island_rank::VARCHAR, '-') AS rank_text
FROM stream_ranks
