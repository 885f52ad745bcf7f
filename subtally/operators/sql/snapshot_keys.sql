-- The snapshot row as one (key, value_long) row per metric column.
WITH snap AS ({snapshot_row})
SELECT unnest(['total', 'trials', 'campaign2025_trials', 'revenue30_trials', 'active_subscriptions',
               'past_due_subscriptions', 'yearly_subscriptions', 'cancelled_subscriptions',
               'cancel_after_trial', 'cancel_during_trial', 'ios_first_time_downloads',
               'ios_total_downloads', 'google_play_active_installs']) AS key,
       unnest([total, trials, campaign2025_trials, revenue30_trials, active_subscriptions,
               past_due_subscriptions, yearly_subscriptions, cancelled_subscriptions,
               cancel_after_trial, cancel_during_trial, ios_first_time_downloads,
               ios_total_downloads, google_play_active_installs]) AS value_long
FROM snap
