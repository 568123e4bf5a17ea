-- Final results from the marks known at the default moment.
-- uses: marks_as_of
WITH marks AS (SELECT * FROM marks_as_of)
SELECT * FROM ({final_results})
