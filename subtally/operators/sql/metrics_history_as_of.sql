-- The metrics of every run date from {first} to {last}, with snapshot and coupon figures as they stood on it.
WITH runs AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY total ASC NULLS LAST, trials ASC NULLS LAST, campaign2025_trials ASC NULLS LAST, revenue30_trials ASC NULLS LAST, active_subscriptions ASC NULLS LAST, past_due_subscriptions ASC NULLS LAST, yearly_subscriptions ASC NULLS LAST, cancelled_subscriptions ASC NULLS LAST, cancel_after_trial ASC NULLS LAST, cancel_during_trial ASC NULLS LAST, ios_first_time_downloads ASC NULLS LAST, ios_total_downloads ASC NULLS LAST, google_play_active_installs ASC NULLS LAST) AS place
  FROM stats_daily_history
), snap AS (
  SELECT r.as_of, k.* EXCLUDE (place) FROM runs r JOIN ranked k ON k.place = 1
    AND k.snapshot_date = (SELECT max(h.snapshot_date) FROM stats_daily_history h WHERE h.snapshot_date < r.as_of)
), coupons AS (
  SELECT *, row_number() OVER (PARTITION BY as_of, coupon_code ORDER BY total_trials DESC NULLS LAST,
    total_conversions DESC NULLS LAST, percent_converted DESC NULLS LAST) AS place
  FROM ({coupon_conversion_history})
)
SELECT report_date, key, value_long, value_double FROM ({metrics_history})
WHERE regexp_matches(key, '^churn_(conversion|canceled|none|new_signup|past_due)_(all|week|month)$')
  OR regexp_matches(key, '^(all|last_week|last_month)_(new_signups_with(out)?_coupon|total_new_signups)$')
UNION ALL SELECT as_of - 1, unnest(['total', 'trials', 'campaign2025_trials', 'revenue30_trials', 'active_subscriptions', 'past_due_subscriptions', 'yearly_subscriptions', 'cancelled_subscriptions', 'cancel_after_trial', 'cancel_during_trial', 'ios_first_time_downloads', 'ios_total_downloads', 'google_play_active_installs']),
  unnest([total, trials, campaign2025_trials, revenue30_trials, active_subscriptions, past_due_subscriptions, yearly_subscriptions, cancelled_subscriptions, cancel_after_trial, cancel_during_trial, ios_first_time_downloads, ios_total_downloads, google_play_active_installs]), CAST(NULL AS DOUBLE) FROM snap
UNION ALL SELECT as_of - 1, coupon_code || '_coupon_active_subscriptions', coupon_active_subscriptions, NULL FROM coupons WHERE place = 1
UNION ALL SELECT as_of - 1, coupon_code || '_total_trials', total_trials, NULL FROM coupons WHERE place = 1
UNION ALL SELECT as_of - 1, coupon_code || '_total_conversions', total_conversions, NULL FROM coupons WHERE place = 1
UNION ALL SELECT as_of - 1, coupon_code || '_conversion_rate', NULL, CAST(percent_converted AS DOUBLE) FROM coupons WHERE place = 1
