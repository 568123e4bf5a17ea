-- Attendance and passes for every subset of stream, district and medium.
-- uses: student_results
SELECT grouping(stream, district_id_ranking, medium)::INTEGER AS level,
       stream, district_id_ranking, medium,
       count(*) AS candidates,
       count(*) FILTER (NOT list_has_any(grades, ['AB'])) AS sat_all,
       count(*) FILTER (NOT list_has_any(grades, ['AB', 'W'])) AS passed_all,
       passed_all / nullif(sat_all, 0) AS pass_rate
FROM student_results
GROUP BY CUBE (stream, district_id_ranking, medium)
HAVING count(*) > 0
