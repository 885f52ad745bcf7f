-- Metrics of the latest importable payload of each report date (received last, then larger id).
WITH c AS ({payload_checks}),
w AS (
  SELECT payload_id FROM (
    SELECT payload_id, row_number() OVER (PARTITION BY report_date ORDER BY received_at DESC, payload_id DESC) AS rn
    FROM c WHERE reason IS NULL) WHERE rn = 1
), m AS ({document_members})
SELECT m.report_date, m.key, m.value_long, m.value_double FROM m JOIN w ON w.payload_id = m.payload_id
