-- Every received payload with the first check it fails (NULL when importable) and its members.
WITH p AS (
  SELECT payload_id, received_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
  FROM metric_payloads
), head AS (
  SELECT *,
    CASE WHEN obj IS NOT NULL THEN json_type(obj, '$.report_date') END AS rd_type,
    CASE WHEN obj IS NOT NULL THEN obj ->> '$.report_date' END AS rd_text
  FROM p
), members AS (
  SELECT p.payload_id, e.key, e.type, e.value
  FROM p, json_each(p.obj) e
  WHERE p.obj IS NOT NULL AND e.key <> 'report_date'
), bad AS (
  SELECT DISTINCT payload_id FROM members
  WHERE NOT (
    type = 'NULL'
    OR (suffix(key, '_conversion_rate') AND type IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
    OR (NOT suffix(key, '_conversion_rate') AND type IN ('UBIGINT', 'BIGINT')
        AND TRY_CAST(value AS BIGINT) IS NOT NULL)
    OR (NOT suffix(key, '_conversion_rate') AND type = 'DOUBLE'
        AND TRY_CAST(value AS DOUBLE) = floor(TRY_CAST(value AS DOUBLE))
        AND abs(TRY_CAST(value AS DOUBLE)) < 9.2e18))
), judged AS (
  SELECT h.payload_id, h.received_at, h.obj, h.rd_text,
    CASE WHEN h.obj IS NULL THEN 'malformed'
         WHEN h.rd_type IS NULL OR h.rd_type = 'NULL' THEN 'missing_report_date'
         WHEN NOT coalesce(h.rd_type = 'VARCHAR'
                           AND regexp_full_match(h.rd_text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                           AND try_strptime(h.rd_text, '%m/%d/%Y') IS NOT NULL, false)
           THEN 'bad_report_date'
         WHEN b.payload_id IS NOT NULL THEN 'bad_value' END AS reason
  FROM head h LEFT JOIN bad b ON b.payload_id = h.payload_id
)
SELECT payload_id, received_at, obj, reason,
       CASE WHEN reason IS NULL THEN CAST(try_strptime(rd_text, '%m/%d/%Y') AS DATE) END AS report_date
FROM judged
