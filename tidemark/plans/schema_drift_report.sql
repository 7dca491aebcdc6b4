-- Per file and JSON type of attrs.k (number, string, null, absent): distinct lines.
WITH lines AS (SELECT DISTINCT source_file, byte_offset, attrs FROM change_log),
typed AS (
  SELECT source_file,
         CASE WHEN attrs IS NULL OR NOT json_valid(attrs) OR json_type(attrs::JSON) <> 'OBJECT'
                   OR json_type(attrs::JSON, '$.k') IS NULL THEN 'absent'
              WHEN json_type(attrs::JSON, '$.k') = 'NULL' THEN 'null'
              WHEN json_type(attrs::JSON, '$.k') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
              WHEN json_type(attrs::JSON, '$.k') = 'VARCHAR' THEN 'string'
              ELSE 'other' END AS k_type
  FROM lines)
SELECT source_file, k_type, count(*) AS n_lines FROM typed GROUP BY ALL
