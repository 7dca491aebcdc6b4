-- Distinct lines failing validation, with the first failing reason.
WITH lines AS (
  SELECT DISTINCT op, account_id, source_file, byte_offset, commit_ts FROM change_log
)
SELECT op, account_id, source_file, byte_offset, commit_ts,
       CASE WHEN account_id IS NULL THEN 'null_key'
            WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
            WHEN commit_ts IS NULL THEN 'null_order'
            WHEN NOT regexp_full_match(account_id, 'BAN[0-9]{10}') THEN 'bad_key'
       END AS reason
FROM lines
WHERE reason IS NOT NULL
