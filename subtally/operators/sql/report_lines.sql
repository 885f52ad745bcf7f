-- The six-line report text per report date.
SELECT report_date,
  'Stats for ' || strftime(report_date, '%m/%d/%Y') || chr(10) ||
  '•  Lifetime user total: ' || coalesce(CAST(total AS VARCHAR), 'None') || chr(10) ||
  '•  Active snapshot stats :' || chr(10) ||
  '   ○  Total Active Users: ' || coalesce(CAST(total_active_users AS VARCHAR), 'None') || chr(10) ||
  '   ○  Total Active Trial Users without a coupon: ' || coalesce(CAST(trials_without_coupon AS VARCHAR), 'None') || chr(10) ||
  '   ○  Total Active Trial Users with a coupon: ' || coalesce(CAST(trials_with_coupon AS VARCHAR), 'None') AS message
FROM ({active_user_rollup})
