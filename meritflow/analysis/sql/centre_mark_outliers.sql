-- Each centre's mean gap between papers against its subject's.
-- uses: subject_marks
SELECT subject, centre_id,
       count(*) AS candidates,
       avg(gap) AS mean_gap,
       any_value(overall_gap) AS subject_gap,
       (mean_gap - subject_gap) * sqrt(candidates) / any_value(sd) AS score,
       coalesce(abs(score) > 3, false) AS flagged
FROM (
    SELECT subject, centre_id, part2 - part1 AS gap,
           avg(gap) OVER peers AS overall_gap,
           if(min(gap) OVER peers < max(gap) OVER peers, stddev_pop(gap) OVER peers, NULL) AS sd
    FROM subject_marks
    JOIN students USING (index_no)
    WHERE part1 BETWEEN 0 AND 100 AND part2 BETWEEN 0 AND 100
    WINDOW peers AS (PARTITION BY subject)
)
GROUP BY subject, centre_id
