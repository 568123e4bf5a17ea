-- Candidates whose grades or ranks the feed changes.
-- uses: corrected_results, student_results
SELECT index_no,
       array_to_string(before.grades, ',') AS old_results,
       array_to_string(after.grades, ',') AS new_results,
       before.island_rank AS old_island_rank, after.island_rank AS new_island_rank,
       before.district_rank AS old_district_rank, after.district_rank AS new_district_rank
FROM student_results AS before
JOIN corrected_results AS after USING (index_no)
WHERE old_results <> new_results
   OR old_island_rank IS DISTINCT FROM new_island_rank
   OR old_district_rank IS DISTINCT FROM new_district_rank
