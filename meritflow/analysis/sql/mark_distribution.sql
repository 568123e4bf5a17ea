-- Candidates per subject and whole mark, with running counts.
-- uses: subject_marks
SELECT subject, mark::INTEGER AS mark,
       count(*) FILTER (whole = mark) AS candidates,
       count(*) FILTER (whole >= mark) AS at_or_above,
       100 * at_or_above / nullif(count(whole), 0) AS percent_at_or_above
FROM (SELECT subject, unnest(range(101)) AS mark FROM subject_rules)
LEFT JOIN (
    SELECT subject, least(greatest(floor(total), 0), 100) AS whole
    FROM subject_marks
    WHERE total IS NOT NULL
) USING (subject)
GROUP BY subject, mark
