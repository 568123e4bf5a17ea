-- Candidates per combination of grades.
-- uses: student_results
SELECT stream,
       -- The letters A, B, C, S, W are in alphabetical order; Z stands in for AB.
       replace(array_to_string(list_sort(
           list_transform(grades, lambda grade: if(grade = 'AB', 'Z', grade))), ','),
           'Z', 'AB') AS profile,
       count(*) AS candidates, min(island_rank) AS best_rank, max(island_rank) AS worst_rank
FROM student_results
GROUP BY ALL
