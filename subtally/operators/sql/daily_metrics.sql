-- The metrics of run date {as_of}: snapshot, churn, coupon and signup keys dated {as_of} - 1.
WITH snap AS ({snapshot_keys}), churn AS ({churn_keys}), coupons AS ({coupon_metric_keys}),
periods AS ({signup_period_keys})
SELECT DATE '{as_of}' - 1 AS report_date, key, CAST(value_long AS BIGINT) AS value_long, CAST(NULL AS DOUBLE) AS value_double FROM snap
UNION ALL SELECT DATE '{as_of}' - 1, key, CAST(value_long AS BIGINT), CAST(NULL AS DOUBLE) FROM churn
UNION ALL SELECT DATE '{as_of}' - 1, key, value_long, value_double FROM coupons
UNION ALL SELECT DATE '{as_of}' - 1, key, CAST(value_long AS BIGINT), CAST(NULL AS DOUBLE) FROM periods
