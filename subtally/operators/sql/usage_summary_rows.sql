-- Views per segment and page plus clicks per segment and feature group, {start} to {end}.
SELECT segment, 'views' AS measure, page AS item, views AS value FROM ({segment_page_views})
UNION ALL
SELECT segment, 'clicks' AS measure, feature_group AS item, clicks AS value FROM ({segment_group_clicks})
