-- For each coupon key: whether the sibling trial key exists for that date, and its value.
WITH m AS ({latest_document_metrics}),
k AS ({coupon_key_codes})
SELECT k.report_date, k.coupon_code, t.key IS NOT NULL AS trials_present, t.value_long AS total_trials
FROM k LEFT JOIN m t ON t.report_date = k.report_date AND t.key = k.coupon_code || '_total_trials'
