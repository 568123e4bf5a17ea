-- Rows, nulls and control total of each column of each published name that has rows.
-- uses: final_marks, final_results, subject_marks, subject_scores, stream_scores, stream_ranks
WITH published AS (
    SELECT 'tbl_students' AS name, to_json(students) AS cells FROM students
    UNION ALL SELECT 'tbl_marks', to_json(marks) FROM marks
    UNION ALL SELECT 'tbl_exam_centres', to_json(exam_centres) FROM exam_centres
    UNION ALL SELECT 'tbl_exam_districts', to_json(exam_districts) FROM exam_districts
    UNION ALL SELECT 'final_marks', to_json(final_marks) FROM final_marks
    UNION ALL SELECT 'tbl_final_results', to_json(final_results) FROM final_results
    UNION ALL SELECT 'final_marks_' || subject, to_json(struct_pack(index_no, part1, part2, total))
              FROM subject_marks
    UNION ALL SELECT 'zscore_' || subject, to_json(struct_pack(index_no, zscore, result))
              FROM subject_scores
    UNION ALL SELECT 'zscore_final_' || stream, to_json(stream_scores) FROM stream_scores
    UNION ALL SELECT 'stream_ranking_' || stream, to_json(stream_ranks) FROM stream_ranks
)
SELECT translate(lower(name), ' ()', '___') AS relation_name,
       column_name,
       count(*) AS n_rows,
       count(*) - count(cells ->> column_name) AS n_null,
       CASE WHEN NOT suffix(column_name, '_datetime') THEN coalesce(sum(
           CASE WHEN json_type(cells -> column_name) = 'VARCHAR' THEN length(cells ->> column_name)
                ELSE abs((cells ->> column_name)::DOUBLE) END), 0) END AS control_total
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM published)
WHERE column_name <> 'stream'
GROUP BY name, column_name
