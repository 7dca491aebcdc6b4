-- Current staff count and salary total per department.
WITH raw AS (
  SELECT DISTINCT source_file, byte_offset, line FROM staff_changes
), txt AS (
  SELECT source_file, byte_offset, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM raw
), split AS (
  SELECT source_file, byte_offset, t, string_split(t, chr(9)) AS f FROM txt
), kept AS (
  SELECT * FROM split WHERE t <> '' AND f[1] <> 'Op'
), valid AS (
  SELECT source_file, byte_offset, nullif(f[1], '') AS op, TRY_CAST(nullif(f[2], '') AS BIGINT) AS employee_id, nullif(f[3], '') AS first_name, nullif(f[4], '') AS last_name,
  nullif(f[5], '') AS email, nullif(f[6], '') AS phone_number, nullif(f[7], '') AS hire_date, nullif(f[8], '') AS job_id,
  TRY_CAST(nullif(f[9], '') AS DECIMAL(10,2)) AS salary, TRY_CAST(nullif(f[10], '') AS DECIMAL(4,2)) AS commission_pct,
  TRY_CAST(nullif(f[11], '') AS BIGINT) AS manager_id, TRY_CAST(nullif(f[12], '') AS INTEGER) AS department_id,
    try_strptime(nullif(regexp_extract(source_file, '(?:^|/)(\d{8}-\d{9})[^/]*$', 1), ''), '%Y%m%d-%H%M%S%g') AS file_time
  FROM kept
  WHERE len(f) = 12 AND f[1] IN ('I', 'U', 'D') AND TRY_CAST(nullif(f[2], '') AS BIGINT) IS NOT NULL
), cur AS (
  SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary, commission_pct, manager_id, department_id
  FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY file_time DESC, source_file DESC, byte_offset DESC) AS rn FROM valid) x
  WHERE rn = 1 AND op <> 'D'
)
SELECT department_id, count(*) AS n_staff, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary
FROM cur GROUP BY department_id
