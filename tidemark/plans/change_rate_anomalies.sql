-- Days whose line count per op differs from the mean of the 7 days before by over 2 standard deviations.
WITH lines AS (SELECT DISTINCT source_file, byte_offset, op,
                   make_date(CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1), '') AS BIGINT),
                   CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2), '') AS BIGINT),
                   CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '') AS BIGINT)) AS day FROM change_log),
dates AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM lines),
daily AS (SELECT d.day, o.op, (SELECT count(*) FROM lines l WHERE l.day = d.day AND l.op = o.op) AS n_lines
          FROM dates d, (VALUES ('I'), ('U'), ('D')) o(op)),
rated AS (SELECT a.day, a.op, a.n_lines, avg(b.n_lines) AS mean, stddev_pop(b.n_lines) AS sd, count(*) AS n
          FROM daily a JOIN daily b ON b.op = a.op AND b.day < a.day AND b.day >= a.day - 7 GROUP BY ALL)
SELECT day, op, n_lines, mean, sd FROM rated WHERE n = 7 AND abs(n_lines - mean) > 2 * sd
