-- Distinct 12-field staff lines renamed and cast by the column mappings.
WITH raw AS (
  SELECT DISTINCT source_file, byte_offset, line FROM staff_changes
), txt AS (
  SELECT source_file, byte_offset, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM raw
), split AS (
  SELECT source_file, byte_offset, t, string_split(t, chr(9)) AS f FROM txt
), kept AS (
  SELECT * FROM split WHERE t <> '' AND f[1] <> 'Op'
)
SELECT nullif(f[1], '') AS op, TRY_CAST(nullif(f[2], '') AS BIGINT) AS employee_id, nullif(f[3], '') AS first_name, nullif(f[4], '') AS last_name,
  nullif(f[5], '') AS email, nullif(f[6], '') AS phone_number, nullif(f[7], '') AS hire_date, nullif(f[8], '') AS job_id,
  TRY_CAST(nullif(f[9], '') AS DECIMAL(10,2)) AS salary, TRY_CAST(nullif(f[10], '') AS DECIMAL(4,2)) AS commission_pct,
  TRY_CAST(nullif(f[11], '') AS BIGINT) AS manager_id, TRY_CAST(nullif(f[12], '') AS INTEGER) AS department_id FROM kept WHERE len(f) = 12
