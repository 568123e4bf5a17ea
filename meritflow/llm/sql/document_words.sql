-- Every document with its text, never null, and the list of its words.
SELECT doc_id, coalesce(text, '') AS text,
       regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
