-- Live accounts joined by equal emails or phones, over any number of steps.
WITH RECURSIVE lines AS (SELECT *, make_date(CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1), '') AS BIGINT),
                         CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2), '') AS BIGINT),
                         CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '') AS BIGINT)) AS day FROM change_log),
versions AS (SELECT account_id, email, phone, 'I' AS op, 0 AS src, NULL::TIMESTAMP AS written, '' AS f, 0 AS b FROM account_export
             UNION ALL SELECT account_id, email, phone, op, 1,
                coalesce(try_strptime(nullif(regexp_extract(source_file, '(?:^|/)(\d{8}-\d{9})[^/]*$', 1), ''), '%Y%m%d-%H%M%S%g'), day::TIMESTAMP),
                source_file, byte_offset FROM lines WHERE op IN ('I', 'U', 'D') AND account_id IS NOT NULL),
live AS (SELECT account_id, lower(trim(email, ' ')) AS email, trim(phone, ' ') AS phone FROM versions
         QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY src DESC, written DESC NULLS LAST, f DESC, b DESC) = 1 AND op <> 'D'),
links AS MATERIALIZED (SELECT DISTINCT * FROM (
          SELECT a.account_id AS a, b.account_id AS b FROM live a JOIN live b ON a.email = b.email AND a.email <> ''
          UNION ALL SELECT a.account_id, b.account_id FROM live a JOIN live b ON a.phone = b.phone AND a.phone <> '') WHERE a <> b),
reached AS (SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS account_id, min(b) AS group_id, count(*) AS n_accounts FROM reached GROUP BY a
