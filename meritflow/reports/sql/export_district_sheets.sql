-- The result lists and contact lists of the districts, by their escaped paths.
-- uses: report_district_results, report_directory
WITH filed AS (
    SELECT 'report_district_results' AS report,
           ['results', stream, coalesce(nullif(lower(district), ''), 'unknown_district')] AS names,
           index_no, island_rank
    FROM report_district_results
    UNION ALL
    SELECT 'report_directory',
           [coalesce(nullif(district_ranking, ''), 'unknown_district'), stream], index_no, NULL
    FROM report_directory)
SELECT report,
       array_to_string(
           [array_to_string(
                [CASE WHEN regexp_matches(name[i], '[%/\\:\x00-\x1f\x7f]')
                           OR i = 1 AND name[i] IN ('.', '_')
                      THEN '%' || hex(name[i]) ELSE name[i] END
                 FOR i IN range(1, length(name) + 1)], '')
            FOR name IN names], '/') || '.csv' AS path,
       count(*) AS n_rows,
       min(index_no) AS min_index_no,
       max(index_no) AS max_index_no,
       min(island_rank) AS first_rank
FROM filed
GROUP BY report, names
