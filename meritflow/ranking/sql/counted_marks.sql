-- The six marks of each candidate whose marks rows all agree.
SELECT *
FROM (
    SELECT DISTINCT index_no, subject1_part1, subject1_part2, subject2_part1, subject2_part2,
                    subject3_part1, subject3_part2
    FROM marks
)
QUALIFY count(*) OVER (PARTITION BY index_no) = 1
