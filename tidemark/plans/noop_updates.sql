-- Per folder day, applied updates and those equal to the previous version.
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
         0 AS src, NULL::TIMESTAMP AS file_time FROM account_export
  UNION ALL
  SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, source_file, byte_offset, 1, file_time
  FROM timed WHERE op = 'U' AND account_id IN (SELECT account_id FROM account_export)
), paired AS (
  SELECT *, lag(email) OVER w AS prev_email, lag(meter_id) OVER w AS prev_meter_id, lag(full_name) OVER w AS prev_full_name, lag(phone) OVER w AS prev_phone, lag(opened_on) OVER w AS prev_opened_on, lag(tariff) OVER w AS prev_tariff, lag(credit_limit) OVER w AS prev_credit_limit, lag(attrs) OVER w AS prev_attrs
  FROM versions
  WINDOW w AS (PARTITION BY account_id ORDER BY src, file_time, source_file, byte_offset)
), upd AS (SELECT * FROM paired WHERE src = 1)
SELECT make_date(CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1), '') AS BIGINT),
                CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2), '') AS BIGINT),
                CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '') AS BIGINT)) AS day, count(*) AS n_updates,
       count(*) FILTER (WHERE email IS NOT DISTINCT FROM prev_email AND meter_id IS NOT DISTINCT FROM prev_meter_id AND full_name IS NOT DISTINCT FROM prev_full_name AND phone IS NOT DISTINCT FROM prev_phone AND opened_on IS NOT DISTINCT FROM prev_opened_on AND tariff IS NOT DISTINCT FROM prev_tariff AND credit_limit IS NOT DISTINCT FROM prev_credit_limit AND attrs IS NOT DISTINCT FROM prev_attrs) AS n_noop
FROM upd GROUP BY 1
