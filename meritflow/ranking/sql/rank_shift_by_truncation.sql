-- Ranks from whole-number totals beside the published ranks.
-- uses: stream_ranks
WITH whole AS (
    SELECT index_no, slot,
           CASE WHEN min(trunc(total)) OVER peers < max(trunc(total)) OVER peers
                THEN (trunc(total) - avg(trunc(total)) OVER peers)
                     / stddev_pop(trunc(total)) OVER peers
           END AS z
    FROM subject_marks
    WINDOW peers AS (PARTITION BY subject)
), composites AS (
    SELECT index_no, list_reduce(list(z ORDER BY slot), lambda a, b: a + b) / 3 AS truncated_zscore
    FROM whole
    GROUP BY index_no
)
SELECT index_no, island_rank, truncated_zscore,
       CASE WHEN truncated_zscore IS NOT NULL
            THEN rank() OVER (PARTITION BY stream ORDER BY truncated_zscore DESC NULLS LAST)
       END AS truncated_rank,
       island_rank - truncated_rank AS shift
FROM stream_ranks
JOIN composites USING (index_no)
WHERE island_rank IS NOT NULL
