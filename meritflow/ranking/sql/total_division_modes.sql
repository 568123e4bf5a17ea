-- Each total under the three ways of halving.
-- uses: slot_marks
SELECT index_no, slot,
       total AS total_real,
       trunc(total)::BIGINT AS total_integer,
       CASE WHEN part1 <> trunc(part1) OR part2 <> trunc(part2) THEN total
            ELSE trunc(total) END AS total_per_value
FROM slot_marks
WHERE total IS NOT NULL
