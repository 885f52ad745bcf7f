-- Per report date: lifetime total and the coupon roll-ups of the report.
WITH m AS ({latest_document_metrics}),
l AS ({coupon_trial_lookup}),
k AS ({coupon_key_codes}),
nc AS ({no_coupon_pick}),
tot AS (SELECT report_date, value_long FROM m WHERE key = 'total'),
act AS (SELECT report_date, sum(value_long) AS active FROM k GROUP BY 1),
wc AS (SELECT report_date, sum(total_trials) AS with_coupon FROM l WHERE lower(coupon_code) <> 'no coupon code' GROUP BY 1)
SELECT d.report_date,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM tot WHERE tot.report_date = d.report_date)
            THEN (SELECT value_long FROM tot WHERE tot.report_date = d.report_date) ELSE 0 END AS BIGINT) AS total,
  CAST(coalesce(act.active, 0) AS BIGINT) AS total_active_users,
  nc.trials_without_coupon,
  CAST(coalesce(wc.with_coupon, 0) AS BIGINT) AS trials_with_coupon
FROM (SELECT DISTINCT report_date FROM m) d
LEFT JOIN act ON act.report_date = d.report_date
LEFT JOIN nc ON nc.report_date = d.report_date
LEFT JOIN wc ON wc.report_date = d.report_date
