-- Listed students with the name of the district where they sat.
-- uses: report_directory
SELECT DISTINCT index_no, name, subject_group_id AS stream, district_ranking,
       district AS district_sitting,
       district_id_sitting <> district_id_ranking AS sat_elsewhere
FROM students
JOIN exam_districts ON district_id = district_id_sitting
WHERE index_no IN (SELECT index_no FROM report_directory)
