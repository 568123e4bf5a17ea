-- Results beside the roster, from the merged marks.
-- uses: merge_mark_entries
WITH marks AS (SELECT * FROM merge_mark_entries)
SELECT * FROM ({student_results})
