-- All stored versions of account BAN0000000007: export row and distinct accepted updates.
SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, NULL::VARCHAR AS source_file, NULL::BIGINT AS byte_offset
FROM account_export WHERE account_id = 'BAN0000000007'
UNION ALL
SELECT * FROM (
  SELECT DISTINCT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, source_file, byte_offset
  FROM change_log
  WHERE op = 'U' AND account_id = 'BAN0000000007'
    AND account_id IN (SELECT account_id FROM account_export))
