-- The totals row that sorts first by every metric (NULLs last), dated {as_of} - 1.
SELECT DATE '{as_of}' - 1 AS report_date, total, trials, campaign2025_trials, revenue30_trials,
  active_subscriptions, past_due_subscriptions, yearly_subscriptions, cancelled_subscriptions,
  cancel_after_trial, cancel_during_trial, ios_first_time_downloads, ios_total_downloads,
  google_play_active_installs
FROM stats_daily
ORDER BY total ASC NULLS LAST, trials ASC NULLS LAST, campaign2025_trials ASC NULLS LAST,
  revenue30_trials ASC NULLS LAST, active_subscriptions ASC NULLS LAST,
  past_due_subscriptions ASC NULLS LAST, yearly_subscriptions ASC NULLS LAST,
  cancelled_subscriptions ASC NULLS LAST, cancel_after_trial ASC NULLS LAST,
  cancel_during_trial ASC NULLS LAST, ios_first_time_downloads ASC NULLS LAST,
  ios_total_downloads ASC NULLS LAST, google_play_active_installs ASC NULLS LAST
LIMIT 1
