-- Day folders of the change log with their distinct files and lines.
WITH lines AS (
  SELECT DISTINCT regexp_extract(source_file, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1) AS year,
         regexp_extract(source_file, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2) AS month,
         regexp_extract(source_file, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3) AS day,
         source_file, byte_offset
  FROM change_log
)
SELECT year, month, day, count(DISTINCT source_file) AS file_count, count(*) AS line_count
FROM lines GROUP BY year, month, day
