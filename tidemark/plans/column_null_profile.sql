-- Per export column: rows, nulls, empty strings and exact distinct non-null values.
SELECT 'account_id' AS column_name, count(*) AS n_rows, count(*) - count(account_id) AS n_null,
       count(*) FILTER (WHERE account_id = '') AS n_empty, count(DISTINCT account_id) AS n_distinct FROM account_export
UNION ALL
SELECT 'email' AS column_name, count(*) AS n_rows, count(*) - count(email) AS n_null,
       count(*) FILTER (WHERE email = '') AS n_empty, count(DISTINCT email) AS n_distinct FROM account_export
UNION ALL
SELECT 'meter_id' AS column_name, count(*) AS n_rows, count(*) - count(meter_id) AS n_null,
       count(*) FILTER (WHERE meter_id = '') AS n_empty, count(DISTINCT meter_id) AS n_distinct FROM account_export
UNION ALL
SELECT 'full_name' AS column_name, count(*) AS n_rows, count(*) - count(full_name) AS n_null,
       count(*) FILTER (WHERE full_name = '') AS n_empty, count(DISTINCT full_name) AS n_distinct FROM account_export
UNION ALL
SELECT 'phone' AS column_name, count(*) AS n_rows, count(*) - count(phone) AS n_null,
       count(*) FILTER (WHERE phone = '') AS n_empty, count(DISTINCT phone) AS n_distinct FROM account_export
UNION ALL
SELECT 'opened_on' AS column_name, count(*) AS n_rows, count(*) - count(opened_on) AS n_null,
       count(*) FILTER (WHERE opened_on = '') AS n_empty, count(DISTINCT opened_on) AS n_distinct FROM account_export
UNION ALL
SELECT 'tariff' AS column_name, count(*) AS n_rows, count(*) - count(tariff) AS n_null,
       count(*) FILTER (WHERE tariff = '') AS n_empty, count(DISTINCT tariff) AS n_distinct FROM account_export
UNION ALL
SELECT 'credit_limit' AS column_name, count(*) AS n_rows, count(*) - count(credit_limit) AS n_null,
       count(*) FILTER (WHERE credit_limit = '') AS n_empty, count(DISTINCT credit_limit) AS n_distinct FROM account_export
UNION ALL
SELECT 'fax' AS column_name, count(*) AS n_rows, count(*) - count(fax) AS n_null,
       count(*) FILTER (WHERE fax = '') AS n_empty, count(DISTINCT fax) AS n_distinct FROM account_export
UNION ALL
SELECT 'attrs' AS column_name, count(*) AS n_rows, count(*) - count(attrs) AS n_null,
       count(*) FILTER (WHERE attrs = '') AS n_empty, count(DISTINCT attrs) AS n_distinct FROM account_export
UNION ALL
SELECT 'exported_at', count(*), count(*) - count(exported_at), 0, count(DISTINCT exported_at)
FROM account_export
