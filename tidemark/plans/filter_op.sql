-- Change rows whose op is exactly 'U'.
SELECT op, account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, notes, commit_ts, source_file, byte_offset FROM change_log WHERE op = 'U'
