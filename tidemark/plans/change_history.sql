-- Every version per key (export row first) with version number and validity interval.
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
         0 AS src, NULL::TIMESTAMP AS file_time, 'I' AS op, exported_at::TIMESTAMP AS valid_from
  FROM account_export
  UNION ALL
  SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, source_file, byte_offset, 1, file_time, op, file_time
  FROM timed WHERE op IN ('I', 'U', 'D') AND account_id IS NOT NULL
)
SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs,
       CAST(row_number() OVER w AS INTEGER) AS version, op, source_file, byte_offset, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM versions
WINDOW w AS (PARTITION BY account_id ORDER BY src, file_time, source_file, byte_offset)
