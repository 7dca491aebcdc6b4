-- Lines whose commit time is below the greatest commit time of earlier lines of the key.
WITH lines AS (
  SELECT DISTINCT account_id, source_file, byte_offset, commit_ts FROM change_log
  WHERE account_id IS NOT NULL AND commit_ts IS NOT NULL
), timed AS (SELECT *, coalesce(
      try_strptime(nullif(regexp_extract(source_file, '(?:^|/)(\d{8}-\d{9})[^/]*$', 1), ''), '%Y%m%d-%H%M%S%g'),
      make_timestamp(CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1), '') AS BIGINT),
                     CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2), '') AS BIGINT),
                     CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '') AS BIGINT),
                     0, 0, 0.0)) AS file_time FROM lines),
w AS (
  SELECT *, max(commit_ts) OVER (PARTITION BY account_id ORDER BY file_time, source_file, byte_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
  FROM timed)
SELECT account_id, source_file, byte_offset, commit_ts, max_prior_ts FROM w
WHERE max_prior_ts > commit_ts
