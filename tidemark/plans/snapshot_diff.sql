-- Keys added, removed or changed between the states at 2024-03-08 and 2024-03-22 (upsert rules).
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
), versions AS (
  SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, NULL::VARCHAR AS source_file, NULL::BIGINT AS byte_offset,
         0 AS src, NULL::TIMESTAMP AS file_time, 'I' AS op, exported_at AS commit_ts
  FROM account_export
  UNION ALL
  SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, source_file, byte_offset, 1 AS src, file_time, op, commit_ts
  FROM timed WHERE op IN ('I', 'U', 'D') AND account_id IS NOT NULL
), a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY src DESC, file_time DESC, source_file DESC, byte_offset DESC) AS rn
    FROM versions WHERE src = 0 OR file_time <= TIMESTAMP '2024-03-08 00:00:00') x
  WHERE rn = 1 AND op <> 'D'
), b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY src DESC, file_time DESC, source_file DESC, byte_offset DESC) AS rn
    FROM versions WHERE src = 0 OR file_time <= TIMESTAMP '2024-03-22 00:00:00') x
  WHERE rn = 1 AND op <> 'D'
)
SELECT coalesce(a.account_id, b.account_id) AS account_id,
       CASE WHEN a.account_id IS NULL THEN 'added'
            WHEN b.account_id IS NULL THEN 'removed'
            ELSE 'changed' END AS kind
FROM a FULL OUTER JOIN b ON a.account_id = b.account_id
WHERE a.account_id IS NULL OR b.account_id IS NULL OR a.email IS DISTINCT FROM b.email OR a.meter_id IS DISTINCT FROM b.meter_id OR a.full_name IS DISTINCT FROM b.full_name OR a.phone IS DISTINCT FROM b.phone OR a.opened_on IS DISTINCT FROM b.opened_on OR a.tariff IS DISTINCT FROM b.tariff OR a.credit_limit IS DISTINCT FROM b.credit_limit OR a.attrs IS DISTINCT FROM b.attrs
