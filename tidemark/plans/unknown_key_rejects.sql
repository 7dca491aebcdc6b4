-- Distinct lines not applied in update-only mode, with the first reason.
WITH lines AS (
  SELECT DISTINCT op, account_id, source_file, byte_offset FROM change_log
)
SELECT account_id, op, source_file, byte_offset,
       CASE WHEN account_id IS NULL THEN 'null_key'
            WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
            WHEN op <> 'U' THEN 'not_update'
            WHEN account_id NOT IN (SELECT account_id FROM account_export) THEN 'unknown_key'
       END AS reason
FROM lines
WHERE reason IS NOT NULL
