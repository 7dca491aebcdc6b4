-- Compaction manifest: version files that are not the retained one of their key.
WITH files AS (
  SELECT *, url_decode(regexp_extract(path, '^tier2/accounts/account_id=([^/]*)/', 1)) AS account_id
  FROM object_listing
  WHERE regexp_matches(path, '^tier2/accounts/account_id=[^/]*/[^/]+\.csv$')
    AND NOT contains(path, '$folder$') AND NOT starts_with(path, 'tier2/accounts/_temporary/')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY modified_at DESC, path ASC) AS version_rank
  FROM files
)
SELECT path, account_id, modified_at, size_bytes FROM ranked WHERE version_rank > 1
