-- Stored versions after every batch: export rows plus each distinct accepted update once.
SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, NULL::VARCHAR AS source_file, NULL::BIGINT AS byte_offset FROM account_export
UNION ALL
SELECT DISTINCT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, source_file, byte_offset FROM change_log
WHERE op = 'U' AND account_id IN (SELECT account_id FROM account_export)
