-- Live accounts whose version files are missing or older than their last change.
WITH versions AS (
  SELECT account_id, 'I' AS op, 0 AS src, NULL AS source_file, NULL AS byte_offset, exported_at AS changed_at
  FROM account_export
  UNION ALL
  SELECT account_id, op, 1, source_file, byte_offset, timezone('UTC', file_time)
  FROM (SELECT DISTINCT account_id, op, source_file, byte_offset,
            coalesce(try_strptime(nullif(regexp_extract(source_file, '(?:^|/)(\d{8}-\d{9})[^/]*$', 1), ''), '%Y%m%d-%H%M%S%g'),
                     try_strptime(regexp_extract(source_file, '(\d{4}/\d{2}/\d{2})/[^/]*$', 1), '%Y/%m/%d')) AS file_time
        FROM change_log WHERE op IN ('I', 'U', 'D') AND account_id IS NOT NULL)
), live AS (
  SELECT account_id, op, changed_at FROM versions
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY src DESC, changed_at DESC, source_file DESC, byte_offset DESC) = 1
), stored AS (
  SELECT regexp_extract(path, '^tier2/accounts/account_id=([^/]*)/[^/]+\.csv$', 1) AS account_id, max(modified_at) AS newest_file
  FROM object_listing
  WHERE regexp_matches(path, '^tier2/accounts/account_id=[^/]*/[^/]+\.csv$') AND NOT contains(path, '$folder$')
  GROUP BY 1
)
SELECT account_id, CASE WHEN newest_file IS NULL THEN 'missing' ELSE 'stale' END AS issue, changed_at, newest_file
FROM live LEFT JOIN stored USING (account_id)
WHERE op <> 'D' AND (newest_file IS NULL OR newest_file < changed_at)
