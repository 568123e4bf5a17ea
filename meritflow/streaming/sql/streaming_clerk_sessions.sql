-- Each clerk's runs of entries without a pause of over 15 minutes.
SELECT clerk_id, min(entered_at) AS started_at, max(entered_at) AS ended_at, count(*) AS entries
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 15 MINUTES)
                  OVER (PARTITION BY clerk_id ORDER BY entered_at) AS session_no
    FROM (
        SELECT clerk_id, entered_at,
               entered_at
               - lag(entered_at) OVER (PARTITION BY clerk_id ORDER BY entered_at) AS pause
        FROM (SELECT DISTINCT * FROM mark_entries)
        WHERE clerk_id IS NOT NULL
    )
)
GROUP BY clerk_id, session_no
