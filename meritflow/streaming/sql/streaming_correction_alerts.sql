-- Two entries of a paper within 24 hours whose marks differ by 10 or more.
-- uses: paper_entries
SELECT a.entry_id AS first_entry_id, b.entry_id AS second_entry_id, index_no, slot, paper,
       b.mark - a.mark AS mark_change
FROM paper_entries AS a
JOIN paper_entries AS b USING (index_no, slot, paper)
WHERE (a.entered_at, a.entry_id) < (b.entered_at, b.entry_id)
  AND b.entered_at <= a.entered_at + INTERVAL 24 HOURS
  AND abs(b.mark - a.mark) >= 10
