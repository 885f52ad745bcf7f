-- The report text for every report date with an importable document; a document without metrics reports zeros.
WITH c AS ({payload_checks}),
covered AS (SELECT DISTINCT report_date FROM c WHERE reason IS NULL),
r AS ({active_user_rollup}),
s AS (
  SELECT v.report_date,
    CASE WHEN r.report_date IS NULL THEN 0 ELSE r.total END AS total,
    CASE WHEN r.report_date IS NULL THEN 0 ELSE r.total_active_users END AS total_active_users,
    CASE WHEN r.report_date IS NULL THEN 0 ELSE r.trials_without_coupon END AS trials_without_coupon,
    CASE WHEN r.report_date IS NULL THEN 0 ELSE r.trials_with_coupon END AS trials_with_coupon
  FROM covered v LEFT JOIN r ON r.report_date = v.report_date
)
SELECT report_date,
  'Stats for ' || strftime(report_date, '%m/%d/%Y') || chr(10) ||
  '•  Lifetime user total: ' || coalesce(CAST(total AS VARCHAR), 'None') || chr(10) ||
  '•  Active snapshot stats :' || chr(10) ||
  '   ○  Total Active Users: ' || coalesce(CAST(total_active_users AS VARCHAR), 'None') || chr(10) ||
  '   ○  Total Active Trial Users without a coupon: ' || coalesce(CAST(trials_without_coupon AS VARCHAR), 'None') || chr(10) ||
  '   ○  Total Active Trial Users with a coupon: ' || coalesce(CAST(trials_with_coupon AS VARCHAR), 'None') AS message
FROM s
