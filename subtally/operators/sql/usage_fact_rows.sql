-- Page and feature events as one usage fact.
SELECT 'page' AS kind, visitor_id, page_id AS item_id, day, num_events, loaded_at FROM page_events
UNION ALL
SELECT 'feature' AS kind, visitor_id, feature_id AS item_id, day, num_events, loaded_at FROM feature_events
