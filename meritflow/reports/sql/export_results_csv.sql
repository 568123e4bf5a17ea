-- Each result as a CSV record.
-- uses: student_results, final_marks
SELECT index_no,
       concat_ws(',',
           CASE WHEN regexp_matches(printed_name, '[,"\r]')
                THEN '"' || replace(printed_name, '"', '""') || '"' ELSE printed_name END,
           index_no,
           coalesce(regexp_replace(subject1_total::VARCHAR, '\.0$', ''), ''),
           coalesce(regexp_replace(subject2_total::VARCHAR, '\.0$', ''), ''),
           coalesce(regexp_replace(subject3_total::VARCHAR, '\.0$', ''), ''),
           coalesce(subject2_result, ''),
           coalesce(island_rank::VARCHAR, '-'),
           coalesce(district_rank::VARCHAR, '-')) AS line
FROM (SELECT *, replace(coalesce(name, ''), chr(10), '') AS printed_name FROM student_results)
JOIN final_marks USING (index_no)
