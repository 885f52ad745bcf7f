-- Rows of the daily extract's five inputs with each issue at {as_of}, one count per issue.
WITH k AS (
  SELECT 'stats_daily' AS source, 'surplus_row' AS issue, greatest(count(*) - 1, 0) AS affected FROM stats_daily
  UNION ALL SELECT 'stats_daily', 'null_metric', count(*) FROM stats_daily t WHERE len(list_filter(
    [total, trials, campaign2025_trials, revenue30_trials, active_subscriptions, past_due_subscriptions, yearly_subscriptions, cancelled_subscriptions,
     cancel_after_trial, cancel_during_trial, ios_first_time_downloads, ios_total_downloads, google_play_active_installs], lambda x: x IS NULL)) > 0
  UNION ALL SELECT 'signup_churn', 'null_email', count(*) FROM signup_churn WHERE email IS NULL
  UNION ALL SELECT 'signup_churn', 'null_date', count(*) FROM signup_churn WHERE status_date IS NULL
  UNION ALL SELECT 'signup_churn', 'future_date', count(*) FROM signup_churn WHERE status_date >= DATE '{as_of}'
  UNION ALL SELECT 'signup_churn', 'uncounted_status', count(*) FROM signup_churn
    WHERE coalesce(status, '') NOT IN ('Conversion', 'Canceled', 'None', 'New Signup')
  UNION ALL SELECT 'coupon_activity', 'null_email', count(*) FROM coupon_activity WHERE email IS NULL
  UNION ALL SELECT 'coupon_activity', 'null_code', count(*) FROM coupon_activity WHERE coupon_code IS NULL
  UNION ALL SELECT 'coupon_activity', 'missing_rate', count(*) FROM coupon_activity a WHERE coupon_code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM coupon_rates r WHERE r.coupon_code = a.coupon_code)
  UNION ALL SELECT 'coupon_rates', 'null_code', count(*) FROM coupon_rates WHERE coupon_code IS NULL
  UNION ALL SELECT 'coupon_rates', 'repeated_code', count(*) FROM coupon_rates WHERE coupon_code IN (
    SELECT coupon_code FROM coupon_rates WHERE coupon_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'coupon_rates', 'null_figure', count(*) FROM coupon_rates
    WHERE total_trials IS NULL OR total_conversions IS NULL OR percent_converted IS NULL
  UNION ALL SELECT 'coupon_rates', 'missing_activity', count(*) FROM coupon_rates r WHERE coupon_code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM coupon_activity a WHERE a.coupon_code = r.coupon_code AND a.email IS NOT NULL)
  UNION ALL SELECT 'trial_signups', 'null_date', count(*) FROM trial_signups WHERE signup_date IS NULL
  UNION ALL SELECT 'trial_signups', 'future_date', count(*) FROM trial_signups WHERE CAST(signup_date AS DATE) >= DATE '{as_of}'
  UNION ALL SELECT 'trial_signups', 'repeated_row', count(*) - count(DISTINCT signup_id) FROM trial_signups
  UNION ALL SELECT 'trial_signups', 'misspelt_no_coupon', count(*) FROM trial_signups
    WHERE coupon_code <> 'No Coupon Code' AND lower(trim(coupon_code)) = 'no coupon code'
), n AS (
  SELECT 'stats_daily' AS source, count(*) AS total_rows FROM stats_daily UNION ALL SELECT 'signup_churn', count(*) FROM signup_churn
  UNION ALL SELECT 'coupon_activity', count(*) FROM coupon_activity UNION ALL SELECT 'coupon_rates', count(*) FROM coupon_rates
  UNION ALL SELECT 'trial_signups', count(*) FROM trial_signups
)
SELECT source, issue, affected, total_rows FROM k JOIN n USING (source)
