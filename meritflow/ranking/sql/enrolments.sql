-- Which subject each student takes in which slot.
SELECT students.index_no, taken.stream, taken.slot, taken.subject
FROM students
JOIN (
    SELECT stream, 1 AS slot, subject1 AS subject FROM stream_rules
    UNION ALL SELECT stream, 2, subject2 FROM stream_rules
    UNION ALL SELECT stream, 3, subject3 FROM stream_rules
) AS taken ON taken.stream = students.subject_group_id
WHERE taken.subject IS NOT NULL
