-- The commonest school name within two edits of each name.
-- uses: school_keys
WITH names AS (SELECT school_key, count(*) AS candidates FROM school_keys GROUP BY school_key)
SELECT own.school_key, own.candidates, other.school_key AS suggested_key,
       -- DuckDB counts edits in bytes, which is right as long as the edited letters are ASCII.
       levenshtein(own.school_key, other.school_key)::INTEGER AS distance
FROM names AS own
JOIN names AS other ON abs(length(own.school_key) - length(other.school_key)) <= 2
WHERE distance <= 2
QUALIFY 1 = row_number() OVER (PARTITION BY own.school_key
                               ORDER BY other.candidates DESC, distance, other.school_key)
