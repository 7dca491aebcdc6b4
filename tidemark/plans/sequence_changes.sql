-- 0-based rank of each distinct line's byte_offset within its file.
SELECT source_file, byte_offset,
       row_number() OVER (PARTITION BY source_file ORDER BY byte_offset) - 1 AS new_id
FROM (SELECT DISTINCT source_file, byte_offset FROM change_log) t
