-- The content of each result slip.
-- uses: student_results
SELECT index_no, name, stream, zscore,
       list_filter([subject1, subject2, subject3], lambda label: label IS NOT NULL) AS subjects,
       grades AS results, island_rank, district_rank
FROM student_results
