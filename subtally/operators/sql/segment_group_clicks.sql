-- Clicks per configured segment and feature group, summed over the group's list entries.
WITH m AS (SELECT DISTINCT segment_id, visitor_id FROM segment_members),
entries AS (SELECT feature_group, unnest(feature_ids) AS feature_id FROM feature_groups),
t AS (
  SELECT m.segment_id, e.feature_id, sum(e.num_events) AS clicks
  FROM feature_events e JOIN m ON m.visitor_id = e.visitor_id
  WHERE e.day BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY 1, 2
),
g AS (
  SELECT t.segment_id, en.feature_group, sum(t.clicks) AS clicks
  FROM t JOIN entries en ON en.feature_id = t.feature_id GROUP BY 1, 2
)
SELECT s.segment, fg.feature_group, CAST(coalesce(g.clicks, 0) AS BIGINT) AS clicks
FROM audience_segments s CROSS JOIN feature_groups fg
LEFT JOIN g ON g.segment_id = s.segment_id AND g.feature_group = fg.feature_group
