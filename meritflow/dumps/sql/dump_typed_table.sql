-- The roster of each dump.
-- uses: loaded_rows
SELECT dump_file,
       try_cast(cell['index_no'] AS BIGINT) AS index_no,
       cell['name'] AS name,
       cell['subject_group_id'] AS subject_group_id,
       try_cast(cell['district_id_ranking'] AS BIGINT) AS district_id_ranking,
       cell['district_ranking'] AS district_ranking,
       try_cast(cell['district_id_sitting'] AS BIGINT) AS district_id_sitting,
       try_cast(cell['centre_id'] AS BIGINT) AS centre_id,
       cell['medium'] AS medium,
       cell['school'] AS school,
       cell['email'] AS email,
       cell['telephone'] AS telephone
FROM loaded_rows
WHERE table_name = 'tbl_students'
