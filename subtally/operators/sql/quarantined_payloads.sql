-- Payloads that cannot be imported, with the first reason.
SELECT payload_id, received_at, reason FROM ({payload_checks}) WHERE reason IS NOT NULL
