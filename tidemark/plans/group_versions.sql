-- Version files per key folder, oldest first.
WITH files AS (
  SELECT *, url_decode(regexp_extract(path, '^tier2/accounts/account_id=([^/]*)/', 1)) AS account_id
  FROM object_listing
  WHERE regexp_matches(path, '^tier2/accounts/account_id=[^/]*/[^/]+\.csv$')
    AND NOT contains(path, '$folder$') AND NOT starts_with(path, 'tier2/accounts/_temporary/')
)
SELECT account_id, count(*) AS n_files, list(path ORDER BY modified_at, path) AS files
FROM files GROUP BY account_id
