-- Entries per centre and hour of keying.
SELECT centre_id, date_trunc('hour', entered_at) AS hour_start,
       count(*) AS entries,
       count(*) FILTER (mark IS NULL) AS cleared,
       count(*) FILTER (received_at - entered_at > INTERVAL 1 HOUR) AS late
FROM (SELECT DISTINCT * FROM mark_entries)
GROUP BY ALL
