-- Distinct change lines numbered within their file, with date partitions.
WITH lines AS (SELECT DISTINCT * FROM change_log)
SELECT row_number() OVER (PARTITION BY source_file ORDER BY byte_offset) - 1 AS new_id,
       op, account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, notes, commit_ts, source_file, byte_offset, nullif(regexp_extract(source_file, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1), '') AS year,
       nullif(regexp_extract(source_file, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2), '') AS month,
       nullif(regexp_extract(source_file, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '') AS day
FROM lines
