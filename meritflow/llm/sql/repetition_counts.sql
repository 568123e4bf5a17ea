-- The counts behind each document's quality verdict.
-- uses: document_words
WITH windows AS (
    SELECT doc_id, first, count(*) OVER (PARTITION BY doc_id, words[first:first + 7]) AS copies
    FROM (SELECT *, unnest(range(1, len(words) - 6)) AS first FROM document_words)
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(first, first + 8)) AS place FROM windows WHERE copies > 1)
    GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(string_split(text, chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM document_words
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined
LEFT JOIN covered USING (doc_id)
