-- All lines from 2024-03-15 on; of those before, each key's last valid change and its last update.
WITH lines AS (
  SELECT DISTINCT * FROM change_log
), timed AS (
  SELECT *, coalesce(try_strptime(nullif(regexp_extract(source_file, '(?:^|/)(\d{8}-\d{9})[^/]*$', 1), ''), '%Y%m%d-%H%M%S%g'),
                     try_strptime(regexp_extract(source_file, '(\d{4}/\d{2}/\d{2})/[^/]*$', 1), '%Y/%m/%d')) AS file_time,
         op IN ('I', 'U', 'D') AND account_id IS NOT NULL AS valid
  FROM lines
), ranked AS (
  SELECT *, file_time >= TIMESTAMP '2024-03-15 00:00:00' AS recent,
         row_number() OVER (PARTITION BY account_id, valid, recent ORDER BY file_time DESC, source_file DESC, byte_offset DESC) AS change,
         row_number() OVER (PARTITION BY account_id, op, recent ORDER BY file_time DESC, source_file DESC, byte_offset DESC) AS same_op
  FROM timed
)
SELECT op, account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, notes, commit_ts, source_file, byte_offset
FROM ranked WHERE recent OR (valid AND (change = 1 OR (op = 'U' AND same_op = 1)))
