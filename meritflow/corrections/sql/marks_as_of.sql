-- The marks that had been entered by the default moment.
SELECT index_no,
       if(sub1_p1_datetime > moment, NULL, subject1_part1) AS subject1_part1,
       if(sub1_p2_datetime > moment, NULL, subject1_part2) AS subject1_part2,
       if(sub2_p1_datetime > moment, NULL, subject2_part1) AS subject2_part1,
       if(sub2_p2_datetime > moment, NULL, subject2_part2) AS subject2_part2,
       if(sub3_p1_datetime > moment, NULL, subject3_part1) AS subject3_part1,
       if(sub3_p2_datetime > moment, NULL, subject3_part2) AS subject3_part2
FROM (SELECT *, TIMESTAMP '2025-03-11 18:00:00' AS moment FROM marks)
