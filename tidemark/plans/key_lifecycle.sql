-- Per key: exported, counts per op, first and last change time, last op and liveness.
WITH lines AS (
  SELECT DISTINCT * FROM change_log
), timed AS (
  SELECT *, coalesce(
      try_strptime(nullif(regexp_extract(source_file, '(?:^|/)(\d{8}-\d{9})[^/]*$', 1), ''), '%Y%m%d-%H%M%S%g'),
      make_timestamp(CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1), '') AS BIGINT),
                     CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2), '') AS BIGINT),
                     CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '') AS BIGINT),
                     0, 0, 0.0)) AS file_time
  FROM lines
), valid AS (
  SELECT * FROM timed WHERE op IN ('I', 'U', 'D') AND account_id IS NOT NULL
), agg AS (
  SELECT account_id,
         count(*) FILTER (WHERE op = 'I') AS n_inserts,
         count(*) FILTER (WHERE op = 'U') AS n_updates,
         count(*) FILTER (WHERE op = 'D') AS n_deletes,
         min(file_time) AS first_change, max(file_time) AS last_change,
         arg_max(op, (file_time, source_file, byte_offset)) AS last_op
  FROM valid GROUP BY account_id
), keys AS (
  SELECT account_id FROM account_export UNION SELECT account_id FROM valid
)
SELECT k.account_id,
       k.account_id IN (SELECT account_id FROM account_export) AS exported,
       coalesce(n_inserts, 0) AS n_inserts, coalesce(n_updates, 0) AS n_updates,
       coalesce(n_deletes, 0) AS n_deletes, first_change, last_change, last_op,
       coalesce(last_op <> 'D', TRUE) AS live
FROM keys k LEFT JOIN agg USING (account_id)
