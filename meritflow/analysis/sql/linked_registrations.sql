-- The group of each student under shared emails and telephones.
WITH RECURSIVE contacts AS (
    SELECT index_no, lower(trim(email, ' ')) AS contact FROM students WHERE contains(email, '@')
    UNION ALL
    SELECT index_no, regexp_replace(telephone, '[^0-9]', '', 'g') AS contact FROM students
    WHERE length(contact) >= 7 AND trim(contact, '0') <> ''
), reached AS (
    SELECT index_no, index_no AS member FROM students
    UNION
    SELECT reached.index_no, other.index_no
    FROM reached
    JOIN contacts AS own ON own.index_no = reached.member
    JOIN contacts AS other USING (contact)
)
SELECT index_no, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY index_no
