-- Typed staff change lines; lines that cannot be used keep only their identity and error.
WITH raw AS (
  SELECT DISTINCT source_file, byte_offset, line FROM staff_changes
), txt AS (
  SELECT source_file, byte_offset, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM raw
), split AS (
  SELECT source_file, byte_offset, t, string_split(t, chr(9)) AS f FROM txt
), kept AS (
  SELECT * FROM split WHERE t <> '' AND f[1] <> 'Op'
), judged AS (
  SELECT *, CASE WHEN len(f) <> 12 THEN 'field_count'
                 WHEN f[1] IS NULL OR f[1] NOT IN ('I', 'U', 'D') THEN 'bad_op'
                 WHEN TRY_CAST(nullif(f[2], '') AS BIGINT) IS NULL THEN 'bad_id' END AS error
  FROM kept
), typed AS (
  SELECT source_file, byte_offset, error, nullif(f[1], '') AS op, TRY_CAST(nullif(f[2], '') AS BIGINT) AS employee_id, nullif(f[3], '') AS first_name, nullif(f[4], '') AS last_name,
  nullif(f[5], '') AS email, nullif(f[6], '') AS phone_number, nullif(f[7], '') AS hire_date, nullif(f[8], '') AS job_id,
  TRY_CAST(nullif(f[9], '') AS DECIMAL(10,2)) AS salary, TRY_CAST(nullif(f[10], '') AS DECIMAL(4,2)) AS commission_pct,
  TRY_CAST(nullif(f[11], '') AS BIGINT) AS manager_id, TRY_CAST(nullif(f[12], '') AS INTEGER) AS department_id FROM judged
)
SELECT source_file, byte_offset,
  CASE WHEN error IS NULL THEN op END AS op, CASE WHEN error IS NULL THEN employee_id END AS employee_id,
  CASE WHEN error IS NULL THEN first_name END AS first_name, CASE WHEN error IS NULL THEN last_name END AS last_name,
  CASE WHEN error IS NULL THEN email END AS email, CASE WHEN error IS NULL THEN phone_number END AS phone_number,
  CASE WHEN error IS NULL THEN hire_date END AS hire_date, CASE WHEN error IS NULL THEN job_id END AS job_id,
  CASE WHEN error IS NULL THEN salary END AS salary, CASE WHEN error IS NULL THEN commission_pct END AS commission_pct,
  CASE WHEN error IS NULL THEN manager_id END AS manager_id, CASE WHEN error IS NULL THEN department_id END AS department_id,
  error
FROM typed
