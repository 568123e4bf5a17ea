-- Size, first and last candidate of every paper sheet.
-- uses: report_part_marks, report_centre_sheets, centre_slugs
SELECT path, len(candidates) AS n_rows,
       candidates[1] AS first_index_no, candidates[-1] AS last_index_no
FROM (
    SELECT format('marks-{}-part{}/total.csv', subject, paper) AS path,
           list(index_no ORDER BY mark DESC, index_no) AS candidates
    FROM report_part_marks
    GROUP BY path
    UNION ALL
    SELECT format('marks-{}-part{}/{}/{}.csv', subject, paper,
                  coalesce(lower(district), 'unknown_district'),
                  coalesce(centre_slug, 'unknown_centre')) AS path,
           list(index_no ORDER BY entered_on NULLS FIRST, index_no)
    FROM report_centre_sheets
    JOIN centre_slugs USING (centre_id)
    GROUP BY path
)
