-- Every marks row split into its six papers, each with the other paper of its slot.
SELECT index_no,
       unnest([1, 1, 2, 2, 3, 3]) AS slot,
       unnest([1, 2, 1, 2, 1, 2]) AS paper,
       unnest([subject1_part1, subject1_part2, subject2_part1, subject2_part2,
               subject3_part1, subject3_part2]) AS mark,
       unnest([subject1_part2, subject1_part1, subject2_part2, subject2_part1,
               subject3_part2, subject3_part1]) AS other_mark,
       unnest([sub1_p1_datetime, sub1_p2_datetime, sub2_p1_datetime, sub2_p2_datetime,
               sub3_p1_datetime, sub3_p2_datetime]) AS entered_on
FROM marks
