-- The filing labels of each student.
-- uses: centre_slugs
SELECT index_no,
       regexp_replace(lower(subject_group_id), '[ ()]', '_', 'g') AS stream_slug,
       lower(district_ranking) AS district_slug,
       centre_slug
FROM students
LEFT JOIN centre_slugs USING (centre_id)
