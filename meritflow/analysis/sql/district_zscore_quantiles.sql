-- Order statistics of the composite score per stream and district.
-- uses: student_results
SELECT stream, district_id_ranking, candidates,
       scores[ceil(candidates * 25 / 100)::BIGINT] AS p25,
       scores[ceil(candidates * 50 / 100)::BIGINT] AS p50,
       scores[ceil(candidates * 75 / 100)::BIGINT] AS p75,
       scores[ceil(candidates * 90 / 100)::BIGINT] AS p90
FROM (
    SELECT stream, district_id_ranking,
           count(*) AS candidates, list(zscore ORDER BY zscore) AS scores
    FROM student_results
    WHERE island_rank IS NOT NULL
    GROUP BY ALL
)
