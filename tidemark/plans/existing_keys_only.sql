-- Distinct 'U' lines whose key is an exported key.
SELECT DISTINCT op, account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, commit_ts, source_file, byte_offset
FROM change_log
WHERE op = 'U' AND account_id IN (SELECT account_id FROM account_export)
