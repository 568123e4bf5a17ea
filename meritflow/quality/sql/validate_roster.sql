-- The faults of each student's row.
SELECT index_no, 'unknown_stream' AS problem FROM students
ANTI JOIN stream_rules ON stream = subject_group_id
UNION ALL
SELECT index_no, 'unknown_medium' FROM students
WHERE medium IS NULL OR medium NOT IN ('english', 'tamil')
UNION ALL
SELECT index_no, 'unknown_centre' FROM students
ANTI JOIN exam_centres USING (centre_id)
UNION ALL
SELECT index_no, 'centre_without_district' FROM students
JOIN exam_centres USING (centre_id)
ANTI JOIN exam_districts USING (district_id)
UNION ALL
SELECT index_no, 'unknown_district' FROM students
ANTI JOIN exam_districts ON district_id = district_id_ranking
UNION ALL
SELECT index_no, 'district_name_mismatch' FROM students
WHERE district_id_ranking IN (SELECT district_id FROM exam_districts)
  AND NOT EXISTS (SELECT 1 FROM exam_districts
                  WHERE district_id = district_id_ranking AND district = district_ranking)
