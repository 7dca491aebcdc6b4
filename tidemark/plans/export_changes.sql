-- Distinct changes committed in (2024-03-10, 2024-03-17], in folders of their commit date.
SELECT DISTINCT op, account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, notes, commit_ts, source_file, byte_offset,
  strftime(commit_ts, '%Y') AS year, strftime(commit_ts, '%m') AS month, strftime(commit_ts, '%d') AS day
FROM change_log
WHERE commit_ts > TIMESTAMP '2024-03-10 00:00:00' AND commit_ts <= TIMESTAMP '2024-03-17 00:00:00'
