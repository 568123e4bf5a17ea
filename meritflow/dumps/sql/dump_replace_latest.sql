-- The surviving marks rows of each dump.
-- uses: loaded_rows
SELECT dump_file,
       try_cast(cell['index_no'] AS BIGINT) AS index_no,
       try_cast(cell['subject1_part1'] AS DOUBLE) AS subject1_part1,
       try_cast(cell['subject1_part2'] AS DOUBLE) AS subject1_part2,
       try_cast(cell['subject2_part1'] AS DOUBLE) AS subject2_part1,
       try_cast(cell['subject2_part2'] AS DOUBLE) AS subject2_part2,
       try_cast(cell['subject3_part1'] AS DOUBLE) AS subject3_part1,
       try_cast(cell['subject3_part2'] AS DOUBLE) AS subject3_part2,
       try_cast(cell['sub1_p1_datetime'] AS TIMESTAMP) AS sub1_p1_datetime,
       try_cast(cell['sub1_p2_datetime'] AS TIMESTAMP) AS sub1_p2_datetime,
       try_cast(cell['sub2_p1_datetime'] AS TIMESTAMP) AS sub2_p1_datetime,
       try_cast(cell['sub2_p2_datetime'] AS TIMESTAMP) AS sub2_p2_datetime,
       try_cast(cell['sub3_p1_datetime'] AS TIMESTAMP) AS sub3_p1_datetime,
       try_cast(cell['sub3_p2_datetime'] AS TIMESTAMP) AS sub3_p2_datetime,
       line_no, n_versions
FROM loaded_rows
WHERE table_name = 'tbl_marks'
