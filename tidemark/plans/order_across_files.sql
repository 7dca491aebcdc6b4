-- 0-based rank of each distinct line in change order over the whole log.
WITH lines AS (SELECT DISTINCT source_file, byte_offset FROM change_log),
timed AS (SELECT *, coalesce(
      try_strptime(nullif(regexp_extract(source_file, '(?:^|/)(\d{8}-\d{9})[^/]*$', 1), ''), '%Y%m%d-%H%M%S%g'),
      make_timestamp(CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1), '') AS BIGINT),
                     CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2), '') AS BIGINT),
                     CAST(nullif(regexp_extract(source_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '') AS BIGINT),
                     0, 0, 0.0)) AS file_time FROM lines)
SELECT source_file, byte_offset, file_time,
       row_number() OVER (ORDER BY file_time, source_file, byte_offset) - 1 AS seq
FROM timed
