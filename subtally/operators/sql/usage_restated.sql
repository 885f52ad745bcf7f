-- Usage from {start} through each report date from {first} to {last}: from events loaded by the day after it, and from all events.
WITH r AS (
  SELECT CAST(unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)) AS DATE) AS report_date
), items AS (
  SELECT 'views' AS measure, page AS item, page_id AS id, 1 AS times FROM app_pages
  UNION ALL SELECT 'clicks', feature_group, id, count(*) FROM (SELECT feature_group, unnest(feature_ids) AS id FROM feature_groups) GROUP BY 2, 3
), named AS (
  SELECT 'views' AS measure, page AS item FROM app_pages UNION ALL SELECT 'clicks', feature_group FROM feature_groups
), e AS (
  SELECT 'views' AS measure, page_id AS id, visitor_id, day, CAST(loaded_at AS DATE) AS loaded, num_events FROM page_events
  UNION ALL SELECT 'clicks', feature_id, visitor_id, day, CAST(loaded_at AS DATE), num_events FROM feature_events
), d AS (
  SELECT s.segment, i.measure, i.item, e.day, e.loaded, sum(e.num_events * i.times) AS n
  FROM e JOIN items i USING (measure, id) JOIN (SELECT DISTINCT segment_id, visitor_id FROM segment_members) USING (visitor_id)
  JOIN audience_segments s USING (segment_id) WHERE e.day >= DATE '{start}' GROUP BY ALL
), k AS (
  SELECT r.report_date, s.segment, i.measure, i.item, CAST(coalesce(sum(n) FILTER (loaded <= report_date + 1), 0) AS BIGINT) AS published,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS current
  FROM r CROSS JOIN audience_segments s CROSS JOIN named i
  LEFT JOIN d ON d.segment = s.segment AND d.measure = i.measure AND d.item = i.item AND d.day <= r.report_date GROUP BY 1, 2, 3, 4
)
SELECT *, current - published AS late FROM k
