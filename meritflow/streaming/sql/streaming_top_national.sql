-- The national top 20 from the merged marks.
-- uses: corrected_results
SELECT stream, index_no, zscore, island_rank FROM corrected_results WHERE island_rank <= 20
