-- Views per configured segment and page from {start} to {end}, zero-filled.
WITH m AS (SELECT DISTINCT segment_id, visitor_id FROM segment_members),
t AS (
  SELECT m.segment_id, e.page_id, sum(e.num_events) AS views
  FROM page_events e JOIN m ON m.visitor_id = e.visitor_id
  WHERE e.day BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY 1, 2
)
SELECT s.segment, p.page, CAST(coalesce(t.views, 0) AS BIGINT) AS views
FROM audience_segments s CROSS JOIN app_pages p
LEFT JOIN t ON t.segment_id = s.segment_id AND t.page_id = p.page_id
