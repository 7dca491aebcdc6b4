-- Distinct valid lines per folder day and op.
SELECT make_date(CAST(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1) AS BIGINT),
                 CAST(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2) AS BIGINT),
                 CAST(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3) AS BIGINT)) AS day,
       op, count(*) AS n_lines
FROM (SELECT DISTINCT source_file, byte_offset, op FROM change_log WHERE op IN ('I', 'U', 'D')) t
GROUP BY 1, 2
