-- Data files of the store: key folder, whole epoch seconds, size.
SELECT path, CASE WHEN regexp_matches(path, '(?:^|/)account_id=') THEN url_decode(regexp_extract(path, '(?:^|/)account_id=([^/]*?)(?:_\$folder\$)?(?:/|$)', 1)) END AS partition,
       CAST(floor(epoch_us(modified_at) / 1000000.0) AS BIGINT) AS modified_s, size_bytes
FROM object_listing
WHERE starts_with(path, 'tier2/accounts/') AND ends_with(path, '.csv')
  AND NOT contains(path, '$folder$') AND NOT starts_with(path, 'tier2/accounts/_temporary/')
