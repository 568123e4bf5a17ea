-- Schools of at least three ranked candidates, by mean composite score.
-- uses: student_results, school_keys
SELECT stream, school_key,
       count(*) AS candidates,
       list_avg(list(zscore ORDER BY zscore)) AS mean_zscore,
       count(*) FILTER (list_has_all(['A', 'B', 'C', 'S'], grades)) AS all_passed,
       min(island_rank) AS best_island_rank,
       rank() OVER (PARTITION BY stream ORDER BY round(mean_zscore, 12) DESC) AS league_rank
FROM student_results
JOIN school_keys USING (index_no)
WHERE island_rank IS NOT NULL
GROUP BY stream, school_key
HAVING count(*) >= 3
