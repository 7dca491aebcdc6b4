-- Date partitions of each distinct change line from its dated folder.
SELECT DISTINCT source_file, byte_offset, nullif(regexp_extract(source_file, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1), '') AS year,
       nullif(regexp_extract(source_file, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2), '') AS month,
       nullif(regexp_extract(source_file, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '') AS day FROM change_log
