-- Export rows as op 'I' plus distinct accepted 'U' lines.
SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, 'I' AS op, NULL::VARCHAR AS source_file, NULL::BIGINT AS byte_offset
FROM account_export
UNION ALL
SELECT * FROM (
  SELECT DISTINCT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, op, source_file, byte_offset
  FROM change_log
  WHERE op = 'U' AND account_id IN (SELECT account_id FROM account_export))
