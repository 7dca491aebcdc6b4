-- The export exactly as delivered.
SELECT * FROM account_export
