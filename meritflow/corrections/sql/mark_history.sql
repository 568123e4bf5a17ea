-- The versions of each keyed mark.
-- uses: paper_entries
SELECT index_no, slot, paper,
       row_number() OVER in_order::INTEGER AS version,
       mark, entry_id, clerk_id,
       entered_at AS valid_from,
       lead(entered_at) OVER in_order AS valid_to
FROM (
    SELECT * FROM paper_entries
    WINDOW keyed AS (PARTITION BY index_no, slot, paper ORDER BY entered_at, entry_id)
    QUALIFY row_number() OVER keyed = 1 OR mark IS DISTINCT FROM lag(mark) OVER keyed
)
WINDOW in_order AS (PARTITION BY index_no, slot, paper ORDER BY entered_at, entry_id)
