-- Final results of each dumped sitting.
-- uses: dump_typed_table, dump_replace_latest
WITH taken AS (
    SELECT dump_file, index_no, stream, has_result, ranked, district_id_ranking,
           unnest([1, 2, 3]) AS slot,
           unnest([subject1, subject2, subject3]) AS subject,
           list_sum(unnest([[subject1_part1, subject1_part2], [subject2_part1, subject2_part2],
                            [subject3_part1, subject3_part2]])) / 2 AS total
    FROM dump_typed_table
    JOIN stream_rules ON stream = subject_group_id
    LEFT JOIN dump_replace_latest USING (dump_file, index_no)
), scored AS (
    SELECT *,
           CASE WHEN min(total) OVER peers < max(total) OVER peers
                THEN (total - avg(total) OVER peers) / stddev_pop(total) OVER peers END AS z,
           CASE WHEN total >= cutoff_a THEN 'A' WHEN total >= cutoff_b THEN 'B'
                WHEN total >= cutoff_c THEN 'C' WHEN total >= cutoff_s THEN 'S'
                WHEN total >= cutoff_w THEN 'W' ELSE 'AB' END AS result
    FROM taken
    JOIN subject_rules USING (subject)
    WINDOW peers AS (PARTITION BY dump_file, subject)
), composites AS (
    SELECT dump_file, index_no, stream, ranked, district_id_ranking,
           list_reduce(list(z ORDER BY slot), lambda a, b: a + b) / count(*) AS zscore,
           max(label) FILTER (slot = 1) AS subject1,
           max(result) FILTER (slot = 1) AS subject1_result,
           max(label) FILTER (slot = 2) AS subject2,
           max(result) FILTER (slot = 2) AS subject2_result,
           max(label) FILTER (slot = 3) AS subject3,
           max(result) FILTER (slot = 3) AS subject3_result
    FROM scored
    WHERE has_result
    GROUP BY dump_file, index_no, stream, ranked, district_id_ranking
)
SELECT * EXCLUDE (stream, ranked, district_id_ranking),
       CASE WHEN ranked AND zscore IS NOT NULL
            THEN rank() OVER (PARTITION BY dump_file, stream ORDER BY zscore DESC NULLS LAST)
       END AS island_rank,
       CASE WHEN ranked AND zscore IS NOT NULL
            THEN rank() OVER (PARTITION BY dump_file, stream, district_id_ranking
                              ORDER BY zscore DESC NULLS LAST)
       END AS district_rank
FROM composites
