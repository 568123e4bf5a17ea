-- The tuples of the five tables as SQLite literals, without the z-score.
-- uses: final_results
WITH tuples AS (
    SELECT 'tbl_students' AS table_name, to_json(students) AS cells, NULL AS zscore FROM students
    UNION ALL SELECT 'tbl_marks', to_json(marks), NULL FROM marks
    UNION ALL SELECT 'tbl_exam_centres', to_json(exam_centres), NULL FROM exam_centres
    UNION ALL SELECT 'tbl_exam_districts', to_json(exam_districts), NULL FROM exam_districts
    UNION ALL SELECT 'tbl_final_results', to_json(final_results), zscore FROM final_results
)
SELECT table_name,
       array_to_string(
           [CASE WHEN (cells ->> c) IS NULL THEN if(suffix(c, '_rank'), '''-''', 'NULL')
                 WHEN suffix(c, '_datetime') THEN replace(
                     strftime((cells ->> c)::TIMESTAMP, '''%Y-%m-%d %H:%M:%S.%f'''), '.000000', '')
                 WHEN json_type(cells -> c) = 'VARCHAR'
                     THEN '''' || replace(cells ->> c, '''', '''''') || ''''
                 WHEN (cells ->> c)::DOUBLE = 0 THEN '0'
                 ELSE regexp_replace(cells ->> c, '\.0$', '') END
            FOR c IN json_keys(cells) IF c <> 'zscore'], ',') AS values_text,
       count(*) AS copies,
       max(zscore) AS zscore
FROM tuples
GROUP BY ALL
