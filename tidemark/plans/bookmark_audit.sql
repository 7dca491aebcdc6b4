-- Bookmark issues: file not in the log, applied before sequencing, committed by several runs.
WITH marks AS (SELECT DISTINCT job_name, source_file, run_id FROM job_bookmarks),
pairs AS (SELECT job_name, source_file, count(DISTINCT run_id) AS runs FROM marks GROUP BY ALL)
SELECT job_name, source_file,
       CASE WHEN source_file NOT IN (SELECT source_file FROM change_log) THEN 'not_in_log'
            WHEN job_name = 'accounts_apply' AND source_file NOT IN
                 (SELECT source_file FROM marks WHERE job_name = 'accounts_sequence') THEN 'applied_unsequenced'
            WHEN runs > 1 THEN 'committed_twice' END AS issue
FROM pairs WHERE issue IS NOT NULL
