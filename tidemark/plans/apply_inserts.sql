-- Inserts and updates replace rows of any key; deletes are ignored.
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
  FROM timed WHERE op IN ('I', 'U') AND account_id IS NOT NULL 
)
SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, source_file, byte_offset
FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY src DESC, file_time DESC, source_file DESC, byte_offset DESC) AS rn
  FROM versions
) t
WHERE rn = 1 AND TRUE
