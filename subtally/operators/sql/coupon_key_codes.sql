-- Coupon keys of each report date with the code before the one trailing suffix.
WITH m AS ({latest_document_metrics})
SELECT report_date, key, left(key, length(key) - 28) AS coupon_code, value_long
FROM m WHERE suffix(key, '_coupon_active_subscriptions')
