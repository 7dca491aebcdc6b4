-- Export rows as base versions plus distinct accepted updates numbered within their file.
WITH lines AS (SELECT DISTINCT * FROM change_log),
numbered AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY byte_offset) - 1 AS new_id FROM lines)
SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, NULL::BIGINT AS new_id, NULL::VARCHAR AS source_file, NULL::BIGINT AS byte_offset FROM account_export
UNION ALL
SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, new_id, source_file, byte_offset FROM numbered
WHERE op = 'U' AND account_id IN (SELECT account_id FROM account_export)
