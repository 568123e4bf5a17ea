-- The cumulative quota of each subject and pass grade.
SELECT subject,
       unnest(['A', 'B', 'C', 'S']) AS grade,
       unnest([quota_a, quota_a + quota_b, quota_a + quota_b + quota_c,
               quota_a + quota_b + quota_c + quota_s]) AS share
FROM subject_rules
