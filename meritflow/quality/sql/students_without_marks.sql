-- Students with no marks row.
SELECT index_no, name, subject_group_id AS stream, centre_id
FROM students
WHERE index_no IN (SELECT index_no FROM students EXCEPT SELECT index_no FROM marks)
