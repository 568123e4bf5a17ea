-- Each dumped subject total with its percentile and the present total that stands there.
-- uses: dump_typed_table, dump_replace_latest, subject_scores
WITH taken AS (
    SELECT dump_file, index_no,
           unnest([subject1, subject2, subject3]) AS subject,
           list_sum(unnest([[subject1_part1, subject1_part2], [subject2_part1, subject2_part2],
                            [subject3_part1, subject3_part2]])) / 2 AS total
    FROM dump_typed_table
    JOIN stream_rules ON stream = subject_group_id
    JOIN dump_replace_latest USING (dump_file, index_no)
), placed AS (
    SELECT *,
           rank() OVER (peers ORDER BY total) - 1 + count(*) OVER (peers ORDER BY total) AS halves,
           count(*) OVER peers AS sat_then
    FROM taken
    WHERE subject IS NOT NULL AND total IS NOT NULL
    WINDOW peers AS (PARTITION BY dump_file, subject)
), present AS (
    SELECT subject, list(total ORDER BY total) AS totals, list(result ORDER BY total) AS results
    FROM subject_scores
    WHERE total IS NOT NULL
    GROUP BY subject
)
SELECT dump_file, index_no, subject, total,
       50 * halves / sat_then AS percentile,
       totals[place] AS equated_total,
       results[place] AS equated_result
FROM (
    SELECT *, (len(totals) * halves + 2 * sat_then - 1) // (2 * sat_then) AS place
    FROM placed
    LEFT JOIN present USING (subject)
)
