-- The change log without personal data of accounts deleted by 2024-03-15 and not revived.
WITH keyed AS (
  SELECT *, translate(trim(account_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS key,
            coalesce(try_strptime(nullif(regexp_extract(source_file, '(?:^|/)(\d{8}-\d{9})[^/]*$', 1), ''), '%Y%m%d-%H%M%S%g'),
                     try_strptime(regexp_extract(source_file, '(\d{4}/\d{2}/\d{2})/[^/]*$', 1), '%Y/%m/%d')) AS file_time
  FROM change_log
), due AS (
  SELECT key FROM (
    SELECT key, op, file_time FROM keyed WHERE op IN ('I', 'U', 'D') AND key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY file_time DESC, source_file DESC, byte_offset DESC) = 1)
  WHERE op = 'D' AND file_time <= TIMESTAMP '2024-03-15 00:00:00'
), marked AS (
  SELECT keyed.*, due.key IS NOT NULL AS gone FROM keyed LEFT JOIN due ON keyed.key = due.key
)
SELECT op, account_id, CASE WHEN NOT gone THEN email END AS email, CASE WHEN NOT gone THEN meter_id END AS meter_id,
       CASE WHEN NOT gone THEN full_name END AS full_name, CASE WHEN NOT gone THEN phone END AS phone, opened_on, tariff, credit_limit,
       CASE WHEN NOT gone THEN attrs END AS attrs, CASE WHEN NOT gone THEN notes END AS notes, commit_ts, source_file, byte_offset
FROM marked
