-- attrs.k split by JSON type into a struct of long and string.
WITH j AS (
  SELECT account_id, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN json_extract(attrs, '$.k') END AS k
  FROM account_export
)
SELECT account_id,
  CASE WHEN json_type(k) IN ('UBIGINT', 'BIGINT') THEN {'long': CAST(k AS BIGINT), 'string': NULL::VARCHAR}
       WHEN json_type(k) = 'VARCHAR' THEN {'long': NULL::BIGINT, 'string': json_extract_string(k, '$')}
  END AS k
FROM j
