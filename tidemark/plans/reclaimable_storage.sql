-- Per key folder: files, bytes and bytes freed by keeping only the retained file.
WITH files AS (
  SELECT *, url_decode(regexp_extract(path, '^tier2/accounts/account_id=([^/]*)/', 1)) AS account_id
  FROM object_listing
  WHERE regexp_matches(path, '^tier2/accounts/account_id=[^/]*/[^/]+\.csv$')
    AND NOT contains(path, '$folder$') AND NOT starts_with(path, 'tier2/accounts/_temporary/')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY modified_at DESC, path ASC) AS version_rank
  FROM files
)
SELECT account_id, count(*) AS n_files, sum(size_bytes) AS total_bytes,
       sum(size_bytes) - max(CASE WHEN version_rank = 1 THEN size_bytes END) AS reclaimable_bytes
FROM ranked GROUP BY account_id
