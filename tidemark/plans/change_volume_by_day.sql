-- Per folder day and delivered op: distinct lines, distinct keys, distinct files.
SELECT make_date(CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1), '') AS BIGINT),
                CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2), '') AS BIGINT),
                CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '') AS BIGINT)) AS day, op, count(*) AS n_lines, count(DISTINCT account_id) AS n_keys,
       count(DISTINCT source_file) AS n_files
FROM (SELECT DISTINCT op, account_id, source_file, byte_offset FROM change_log) t
GROUP BY ALL
