-- The label of each centre.
SELECT centre_id,
       regexp_replace(lower(regexp_replace(centre_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
                      '[ /,]', '_', 'g') AS centre_slug
FROM exam_centres
