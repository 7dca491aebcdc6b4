-- Accepted updates of the day folder cdc/2024/03/05, numbered within their file.
WITH lines AS (SELECT DISTINCT * FROM change_log WHERE starts_with(source_file, 'cdc/2024/03/05/')),
numbered AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY byte_offset) - 1 AS new_id FROM lines)
SELECT account_id, new_id, source_file, byte_offset, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, commit_ts
FROM numbered WHERE op = 'U' AND account_id IN (SELECT account_id FROM account_export)
