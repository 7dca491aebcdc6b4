-- Live accounts per tariff written the end of each folder date, compared with the date before.
WITH lines AS (SELECT DISTINCT account_id, op, tariff, source_file, byte_offset,
                   make_date(CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1), '') AS BIGINT),
                   CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2), '') AS BIGINT),
                   CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '') AS BIGINT)) AS day,
                   coalesce(try_strptime(nullif(regexp_extract(source_file, '/(\d{8}-\d{9})[^/]*$', 1), ''), '%Y%m%d-%H%M%S%g'),
                            make_date(CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1), '') AS BIGINT),
                   CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2), '') AS BIGINT),
                   CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '') AS BIGINT))) AS written FROM change_log),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM lines WHERE day IS NOT NULL)),
versions AS (SELECT account_id, tariff, 'I' AS op, DATE '0001-01-01' AS day, NULL AS written, '' AS f, 0 AS b FROM account_export
             UNION ALL SELECT account_id, tariff, op, day, written, source_file, byte_offset FROM lines
             WHERE op IN ('I', 'U', 'D') AND account_id IS NOT NULL AND day IS NOT NULL),
ends AS (SELECT day FROM days UNION SELECT DATE '0001-01-01'),
state AS (SELECT end_day, account_id, tariff FROM (
            SELECT e.day AS end_day, v.*, row_number() OVER (PARTITION BY e.day, account_id ORDER BY written DESC NULLS LAST, f DESC, b DESC) AS r
            FROM ends e JOIN versions v ON v.day <= e.day) WHERE r = 1 AND op <> 'D'),
both_days AS (SELECT d.day, a.account_id AS a, a.tariff AS t, true AS now FROM days d JOIN state a ON a.end_day = d.day
              UNION ALL SELECT d.day, a.account_id, a.tariff, false FROM days d JOIN state a ON a.end_day = coalesce(d.before, DATE '0001-01-01')),
held AS (SELECT day, a, t, bool_or(now) AS now, bool_or(NOT now) AS before FROM both_days GROUP BY ALL)
SELECT day, t AS tariff, count(*) FILTER (now) AS n_accounts, count(*) FILTER (now AND NOT before) AS n_joined,
       count(*) FILTER (before AND NOT now) AS n_left FROM held GROUP BY ALL
