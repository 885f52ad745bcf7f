-- Views per segment id and page id over all days; only pairs with events.
SELECT m.segment_id, e.page_id, CAST(sum(e.num_events) AS BIGINT) AS views
FROM page_events e JOIN (SELECT DISTINCT segment_id, visitor_id FROM segment_members) m
  ON m.visitor_id = e.visitor_id
GROUP BY 1, 2
