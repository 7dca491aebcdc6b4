-- Objects by prefix and suffix, without the exclusion substring.
SELECT path, size_bytes, modified_at, etag FROM object_listing
WHERE starts_with(path, 'tier2/accounts/account_id=') AND ends_with(path, '.csv')
  AND NOT contains(path, '$folder$')
