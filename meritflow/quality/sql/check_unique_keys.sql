-- Keys that occur more than once.
SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT content) AS n_versions
FROM (
    SELECT 'students' AS table_name, index_no AS key_value, t::VARCHAR AS content FROM students t
    UNION ALL SELECT 'marks', index_no, t::VARCHAR FROM marks t
    UNION ALL SELECT 'exam_centres', centre_id, t::VARCHAR FROM exam_centres t
    UNION ALL SELECT 'exam_districts', district_id, t::VARCHAR FROM exam_districts t
    UNION ALL SELECT 'mark_entries', entry_id, t::VARCHAR FROM mark_entries t
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
