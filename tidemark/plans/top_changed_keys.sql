-- The 20 keys with most distinct lines, ranked (ties by key).
SELECT account_id, n_lines, CAST(rank AS INTEGER) AS rank FROM (
  SELECT account_id, n_lines, row_number() OVER (ORDER BY n_lines DESC, account_id) AS rank
  FROM (SELECT account_id, count(*) AS n_lines
        FROM (SELECT DISTINCT account_id, source_file, byte_offset FROM change_log
              WHERE account_id IS NOT NULL) d
        GROUP BY account_id) c) r
WHERE rank <= 20
