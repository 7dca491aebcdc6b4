-- Export row plus distinct accepted updates, counted per exported key.
SELECT e.account_id, 1 + coalesce(u.n, 0) AS n_versions
FROM account_export e
LEFT JOIN (
  SELECT account_id, count(*) AS n FROM (
    SELECT DISTINCT account_id, source_file, byte_offset FROM change_log WHERE op = 'U') x
  GROUP BY account_id) u USING (account_id)
