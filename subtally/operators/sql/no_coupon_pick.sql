-- Per report date: the smallest no-coupon spelling among the coupon codes and its trial figure.
WITH m AS ({latest_document_metrics}),
l AS ({coupon_trial_lookup}),
pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY coupon_code) AS rn
    FROM l WHERE lower(coupon_code) = 'no coupon code') WHERE rn = 1
)
SELECT d.report_date, p.coupon_code AS no_coupon_code,
  CAST(CASE WHEN p.coupon_code IS NULL OR NOT p.trials_present THEN 0 ELSE p.total_trials END AS BIGINT) AS trials_without_coupon
FROM (SELECT DISTINCT report_date FROM m) d LEFT JOIN pick p ON p.report_date = d.report_date
