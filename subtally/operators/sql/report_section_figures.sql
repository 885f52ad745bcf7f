-- Churn, download and coupon keys of each date's latest document, and usage from {start} through the run date.
WITH c AS ({payload_checks}), dates AS (SELECT DISTINCT report_date FROM c WHERE reason IS NULL),
m AS (SELECT DISTINCT segment_id, visitor_id FROM segment_members),
entries AS (SELECT feature_group, unnest(feature_ids) AS feature_id FROM feature_groups),
views AS (
  SELECT segment_id, page_id, day, sum(num_events) AS n FROM page_events JOIN m USING (visitor_id)
  WHERE day >= DATE '{start}' GROUP BY 1, 2, 3
), clicks AS (
  SELECT segment_id, feature_group, day, sum(num_events) AS n FROM feature_events JOIN m USING (visitor_id) JOIN entries USING (feature_id)
  WHERE day >= DATE '{start}' GROUP BY 1, 2, 3
)
SELECT report_date, CASE WHEN key LIKE 'churn%' THEN 'churn' WHEN key LIKE '%installs' OR key LIKE 'ios%' THEN 'downloads' ELSE 'coupons' END AS section,
  '' AS segment, key AS item, value_long, value_double
FROM ({latest_document_metrics})
WHERE regexp_matches(key, '^churn_(conversion|canceled|none|new_signup|past_due)_(all|week|month)$')
  OR key IN ('ios_first_time_downloads', 'ios_total_downloads', 'google_play_active_installs')
  OR regexp_matches(key, '(_coupon_active_subscriptions|_total_trials|_total_conversions|_conversion_rate)$')
UNION ALL SELECT d.report_date, 'page_views', s.segment, p.page, CAST(coalesce(sum(v.n), 0) AS BIGINT), NULL
FROM dates d CROSS JOIN audience_segments s CROSS JOIN app_pages p
LEFT JOIN views v ON v.segment_id = s.segment_id AND v.page_id = p.page_id AND v.day <= d.report_date + 1 GROUP BY 1, 2, 3, 4
UNION ALL SELECT d.report_date, 'feature_clicks', s.segment, g.feature_group, CAST(coalesce(sum(v.n), 0) AS BIGINT), NULL
FROM dates d CROSS JOIN audience_segments s CROSS JOIN feature_groups g
LEFT JOIN clicks v ON v.segment_id = s.segment_id AND v.feature_group = g.feature_group AND v.day <= d.report_date + 1 GROUP BY 1, 2, 3, 4
