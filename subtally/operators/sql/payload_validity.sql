-- Per payload: importable or not, with its report date and number of metric keys.
WITH c AS ({payload_checks})
SELECT c.payload_id, c.reason IS NULL AS valid, c.report_date,
       CASE WHEN c.reason IS NULL THEN CAST((SELECT count(*) FROM json_each(c.obj) e WHERE e.key <> 'report_date') AS INTEGER) END AS n_keys
FROM c
