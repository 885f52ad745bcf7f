-- Clicks per configured segment and each feature id named in a group, {start} to {end}, zero-filled.
WITH m AS (SELECT DISTINCT segment_id, visitor_id FROM segment_members),
f AS (SELECT DISTINCT unnest(feature_ids) AS feature_id FROM feature_groups),
t AS (
  SELECT m.segment_id, e.feature_id, sum(e.num_events) AS clicks
  FROM feature_events e JOIN m ON m.visitor_id = e.visitor_id
  WHERE e.day BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY 1, 2
)
SELECT s.segment, f.feature_id, CAST(coalesce(t.clicks, 0) AS BIGINT) AS clicks
FROM audience_segments s CROSS JOIN f
LEFT JOIN t ON t.segment_id = s.segment_id AND t.feature_id = f.feature_id
