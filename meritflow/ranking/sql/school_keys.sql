-- The students who name a school, with that name less its case and spacing.
SELECT index_no, trim(regexp_replace(lower(school), '[ \t\r\n]+', ' ', 'g'), ' ') AS school_key
FROM students
WHERE school_key <> ''
