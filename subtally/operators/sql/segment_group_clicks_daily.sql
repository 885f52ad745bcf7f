-- Clicks per configured segment, feature group and day from {start} to {end}, zero-filled.
WITH m AS (SELECT DISTINCT segment_id, visitor_id FROM segment_members),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) x(d)),
entries AS (SELECT feature_group, unnest(feature_ids) AS feature_id FROM feature_groups),
t AS (
  SELECT m.segment_id, e.feature_id, e.day, sum(e.num_events) AS clicks
  FROM feature_events e JOIN m ON m.visitor_id = e.visitor_id
  WHERE e.day BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY 1, 2, 3
),
g AS (
  SELECT t.segment_id, en.feature_group, t.day, sum(t.clicks) AS clicks
  FROM t JOIN entries en ON en.feature_id = t.feature_id GROUP BY 1, 2, 3
)
SELECT s.segment, fg.feature_group, d.day, CAST(coalesce(g.clicks, 0) AS BIGINT) AS clicks
FROM audience_segments s CROSS JOIN feature_groups fg CROSS JOIN days d
LEFT JOIN g ON g.segment_id = s.segment_id AND g.feature_group = fg.feature_group AND g.day = d.day
