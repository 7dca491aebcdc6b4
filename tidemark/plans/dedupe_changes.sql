-- One row per delivered line with its number of copies.
SELECT op, account_id, email, meter_id, full_name, phone, opened_on, tariff, credit_limit, attrs, notes, commit_ts, source_file, byte_offset, count(*) AS copies FROM change_log GROUP BY ALL
