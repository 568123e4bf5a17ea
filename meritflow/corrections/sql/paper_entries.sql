-- Each entry that names a paper, once.
SELECT DISTINCT * FROM mark_entries WHERE slot BETWEEN 1 AND 3 AND paper BETWEEN 1 AND 2
