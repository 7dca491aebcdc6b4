-- The export without its all-null column.
SELECT account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, exported_at
FROM account_export
