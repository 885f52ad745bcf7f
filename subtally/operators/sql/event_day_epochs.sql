-- Each distinct page-event day with its UTC midnight in epoch milliseconds.
SELECT day, CAST((day - DATE '1970-01-01') AS BIGINT) * 86400000 AS epoch_ms,
       CAST(CAST((day - DATE '1970-01-01') AS BIGINT) * 86400000 AS VARCHAR) AS epoch_ms_text
FROM (SELECT DISTINCT day FROM page_events)
