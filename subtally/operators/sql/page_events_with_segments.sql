-- Page events from {start} to {end}, one row per distinct segment listing the visitor.
SELECT m.segment_id, e.visitor_id, e.page_id, e.day, e.num_events
FROM page_events e JOIN (SELECT DISTINCT segment_id, visitor_id FROM segment_members) m
  ON m.visitor_id = e.visitor_id
WHERE e.day BETWEEN DATE '{start}' AND DATE '{end}'
