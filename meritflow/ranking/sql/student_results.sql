-- Results beside the roster.
-- uses: final_results
SELECT *, subject_group_id AS stream,
       list_filter([subject1_result, subject2_result, subject3_result],
                   lambda grade: grade IS NOT NULL) AS grades
FROM final_results
JOIN students USING (index_no)
