-- Accounts whose current row came from files delivered in faulty hours only, with the row before.
WITH landed AS (
  SELECT source_file, regexp_extract(landing_path, '^landing/accounts/(\d{4}/\d{2}/\d{2})/', 1) || ' '
         || coalesce(nullif(regexp_extract(landing_path, '^landing/accounts/\d{4}/\d{2}/\d{2}/(\d{2})/', 1), ''), '00') AS hour
  FROM file_arrivals
), faulty AS (
  SELECT source_file FROM landed GROUP BY source_file HAVING bool_and(hour BETWEEN '2024/03/15 00' AND '2024/03/16 11')
), updates AS (
  SELECT DISTINCT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, source_file, byte_offset, source_file IN (FROM faulty) AS bad,
            coalesce(try_strptime(nullif(regexp_extract(source_file, '(?:^|/)(\d{8}-\d{9})[^/]*$', 1), ''), '%Y%m%d-%H%M%S%g'),
                     try_strptime(regexp_extract(source_file, '(\d{4}/\d{2}/\d{2})/[^/]*$', 1), '%Y/%m/%d')) AS file_time
  FROM change_log WHERE op = 'U' AND account_id IN (SELECT account_id FROM account_export)
), current_row AS (
  SELECT * FROM updates
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY file_time DESC, source_file DESC, byte_offset DESC) = 1
), good AS (
  SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, source_file, byte_offset, file_time FROM updates WHERE NOT bad
  UNION ALL
  SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, NULL, NULL, TIMESTAMP '0001-01-01' FROM account_export
), restored AS (
  SELECT * FROM good
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY file_time DESC, source_file DESC, byte_offset DESC) = 1
)
SELECT r.* EXCLUDE (file_time), c.source_file AS bad_file, c.byte_offset AS bad_offset
FROM restored r JOIN current_row c USING (account_id) WHERE c.bad
