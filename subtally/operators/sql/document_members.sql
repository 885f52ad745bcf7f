-- Members of every importable payload, typed: rates as doubles, other figures as longs.
WITH c AS ({payload_checks})
SELECT c.payload_id, c.report_date, e.key,
  CASE WHEN e.type = 'NULL' OR suffix(e.key, '_conversion_rate') THEN NULL
       WHEN e.type IN ('UBIGINT', 'BIGINT') THEN CAST(e.value AS BIGINT)
       ELSE CAST(CAST(e.value AS DOUBLE) AS BIGINT) END AS value_long,
  CASE WHEN e.type <> 'NULL' AND suffix(e.key, '_conversion_rate') THEN CAST(e.value AS DOUBLE) END AS value_double
FROM c, json_each(c.obj) e
WHERE c.reason IS NULL AND e.key <> 'report_date'
