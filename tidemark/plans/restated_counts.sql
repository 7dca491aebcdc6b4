-- Accounts per tariff and calendar day, by the files known at the day's end and by all files up to it.
WITH lines AS (SELECT *, make_date(CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1), '') AS BIGINT),
                         CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2), '') AS BIGINT),
                         CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '') AS BIGINT)) AS day FROM change_log),
days AS (SELECT CAST(unnest(range(min(day)::TIMESTAMP, max(day)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d FROM lines),
arrivals AS (SELECT source_file, min(arrived_at)::TIMESTAMP AS arrived FROM file_arrivals GROUP BY ALL),
versions AS (SELECT account_id, tariff, 'I' AS op, 0 AS src, NULL::TIMESTAMP AS written, '' AS f, 0 AS b, DATE '0001-01-01' AS day, NULL::TIMESTAMP AS arrived
             FROM account_export
             UNION ALL SELECT account_id, tariff, op, 1,
                coalesce(try_strptime(nullif(regexp_extract(source_file, '(?:^|/)(\d{8}-\d{9})[^/]*$', 1), ''), '%Y%m%d-%H%M%S%g'), day::TIMESTAMP),
                source_file, byte_offset, day, arrived FROM lines LEFT JOIN arrivals USING (source_file)
             WHERE op IN ('I', 'U', 'D') AND account_id IS NOT NULL),
corrected AS (SELECT d, tariff, op FROM days JOIN versions ON day <= d
              QUALIFY row_number() OVER (PARTITION BY d, account_id ORDER BY src DESC, written DESC NULLS LAST, f DESC, b DESC) = 1),
reported AS (SELECT d, tariff, op FROM days JOIN versions ON day <= d AND (arrived IS NULL OR arrived < d + INTERVAL 1 DAY)
             QUALIFY row_number() OVER (PARTITION BY d, account_id ORDER BY src DESC, written DESC NULLS LAST, f DESC, b DESC) = 1),
both_counts AS (SELECT d, tariff, 0 AS r, 1 AS c FROM corrected WHERE op <> 'D' UNION ALL SELECT d, tariff, 1, 0 FROM reported WHERE op <> 'D')
SELECT d AS day, tariff, sum(r)::BIGINT AS n_reported, sum(c)::BIGINT AS n_corrected FROM both_counts GROUP BY ALL HAVING sum(r) <> sum(c)
