-- Views and clicks for every seven days counted from {start}, by brute force from the daily figures.
WITH d AS (
  SELECT segment, 'views' AS measure, page AS item, day, views AS value FROM ({segment_page_views_daily})
  UNION ALL SELECT segment, 'clicks', feature_group, day, clicks FROM ({segment_group_clicks_daily})
)
SELECT DATE '{start}' + CAST(7 * ((day - DATE '{start}') // 7) AS INTEGER) AS week_start, segment, measure, item,
  CAST(sum(value) AS BIGINT) AS value
FROM d GROUP BY 1, 2, 3, 4
