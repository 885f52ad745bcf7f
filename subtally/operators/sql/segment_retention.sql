-- Per segment, week of first use from {start} and weeks since: the new visitors and those seen again, by distinct visitors.
WITH e AS (
  SELECT DISTINCT visitor_id, day FROM (SELECT visitor_id, day FROM page_events UNION ALL SELECT visitor_id, day FROM feature_events)
), w AS (
  SELECT CAST(unnest(range(0, (DATE '{end}' - DATE '{start}' + 1) // 7)) AS INTEGER) AS week
), v AS (
  SELECT visitor_id, min(day) AS first_day FROM e GROUP BY 1
), m AS (
  SELECT s.segment, w.week, v.visitor_id FROM audience_segments s JOIN (SELECT DISTINCT segment_id, visitor_id FROM segment_members) USING (segment_id)
  JOIN v USING (visitor_id) JOIN w ON v.first_day BETWEEN DATE '{start}' + 7 * w.week AND DATE '{start}' + 7 * w.week + 6
)
SELECT s.segment, DATE '{start}' + 7 * c.week AS cohort_week, r.week - c.week AS weeks_since,
  count(DISTINCT m.visitor_id) AS visitors, count(DISTINCT e.visitor_id) AS returned
FROM audience_segments s CROSS JOIN w c JOIN w r ON r.week >= c.week
LEFT JOIN m ON m.segment = s.segment AND m.week = c.week
LEFT JOIN e ON e.visitor_id = m.visitor_id AND e.day BETWEEN DATE '{start}' + 7 * r.week AND DATE '{start}' + 7 * r.week + 6
GROUP BY 1, 2, 3
