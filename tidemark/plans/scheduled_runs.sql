-- Per day with arrivals: files taken for the first time, updates accepted, accounts whose winner changed.
WITH taken AS (
  SELECT source_file, min(CAST(timezone('UTC', arrived_at) AS DATE)) AS run_day,
         try_strptime(regexp_extract(source_file, '(\d{4}/\d{2}/\d{2})/[^/]*$', 1), '%Y/%m/%d') AS folder_day,
         coalesce(try_strptime(nullif(regexp_extract(source_file, '(?:^|/)(\d{8}-\d{9})[^/]*$', 1), ''), '%Y%m%d-%H%M%S%g'),
                  folder_day) AS file_time
  FROM file_arrivals
  GROUP BY source_file
), counted AS (
  SELECT run_day, count(*) AS n_files, count(*) FILTER (WHERE folder_day < run_day) AS n_late_files
  FROM taken GROUP BY run_day
), accepted AS (
  SELECT account_id, run_day,
         row_number() OVER (PARTITION BY account_id ORDER BY file_time, source_file, byte_offset) AS place
  FROM (SELECT DISTINCT source_file, byte_offset, account_id FROM change_log
        WHERE op = 'U' AND account_id IN (SELECT account_id FROM account_export))
  JOIN taken USING (source_file)
), newest AS (
  SELECT account_id, run_day, count(*) AS n, max(place) AS place FROM accepted GROUP BY account_id, run_day
), changed AS (
  SELECT run_day, n, place > coalesce(max(place) OVER (PARTITION BY account_id ORDER BY run_day
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS replaced
  FROM newest
), applied AS (
  SELECT run_day, sum(n) AS n_versions, count(*) FILTER (WHERE replaced) AS n_replaced FROM changed GROUP BY run_day
)
SELECT run_day, coalesce(n_files, 0) AS n_files, coalesce(n_late_files, 0) AS n_late_files,
       CAST(coalesce(n_versions, 0) AS BIGINT) AS n_versions, coalesce(n_replaced, 0) AS n_replaced
FROM (SELECT DISTINCT CAST(timezone('UTC', arrived_at) AS DATE) AS run_day FROM file_arrivals)
LEFT JOIN counted USING (run_day)
LEFT JOIN applied USING (run_day)
