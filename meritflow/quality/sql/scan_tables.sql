-- Rows, nulls and longest text of every input column.
WITH lengths AS (
    SELECT 'students' AS table_name, * FROM (
        UNPIVOT (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM students)
        ON COLUMNS(*))
    UNION ALL SELECT 'marks', * FROM (
        UNPIVOT (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM marks)
        ON COLUMNS(*))
    UNION ALL SELECT 'exam_centres', * FROM (
        UNPIVOT (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM exam_centres)
        ON COLUMNS(*))
    UNION ALL SELECT 'exam_districts', * FROM (
        UNPIVOT (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM exam_districts)
        ON COLUMNS(*))
)
SELECT table_name, name AS column_name,
       count(*) AS n_rows,
       count(*) FILTER (value[1] IS NULL) AS n_null,
       (max(length(value[1])) FILTER (value[2] = 'VARCHAR'))::INTEGER AS max_length
FROM lengths
GROUP BY ALL
