-- The latest entry of each paper.
-- uses: paper_entries
SELECT index_no, slot, paper, mark, entered_at, entry_id
FROM paper_entries
QUALIFY 1 = row_number() OVER (PARTITION BY index_no, slot, paper
                               ORDER BY entered_at DESC, entry_id DESC)
