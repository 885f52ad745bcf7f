-- The metrics of every run date from {first} to {last}, by brute force over run dates.
WITH runs AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)
), churn AS ({churn_history}),
churn_long AS (
  SELECT as_of,
    unnest(['churn_conversion_all', 'churn_canceled_all', 'churn_none_all', 'churn_new_signup_all',
            'churn_past_due_all', 'churn_conversion_week', 'churn_canceled_week', 'churn_none_week',
            'churn_new_signup_week', 'churn_past_due_week', 'churn_conversion_month',
            'churn_canceled_month', 'churn_none_month', 'churn_new_signup_month',
            'churn_past_due_month']) AS key,
    unnest([churn_conversion_all, churn_canceled_all, churn_none_all, churn_new_signup_all,
            churn_past_due_all, churn_conversion_week, churn_canceled_week, churn_none_week,
            churn_new_signup_week, churn_past_due_week, churn_conversion_month,
            churn_canceled_month, churn_none_month, churn_new_signup_month,
            churn_past_due_month]) AS value_long
  FROM churn
), s AS (
  SELECT CAST(signup_date AS DATE) AS d, coupon_code IS NULL OR coupon_code = 'No Coupon Code' AS without
  FROM trial_signups
), sp AS (
  SELECT r.as_of, p.period,
    CAST(sum(CASE WHEN s.without THEN 1 WHEN NOT s.without THEN 0 END) AS BIGINT) AS w,
    CAST(sum(CASE WHEN NOT s.without THEN 1 WHEN s.without THEN 0 END) AS BIGINT) AS c,
    CAST(count(s.d) AS BIGINT) AS t
  FROM runs r CROSS JOIN (VALUES ('all'), ('last_week'), ('last_month')) p(period)
  LEFT JOIN s ON (p.period = 'all' AND s.d <= r.as_of - 1)
    OR (p.period = 'last_week' AND s.d >= r.as_of - 7 AND s.d < r.as_of)
    OR (p.period = 'last_month' AND s.d >= CAST(r.as_of - INTERVAL 1 MONTH AS DATE) AND s.d < r.as_of)
  GROUP BY r.as_of, p.period
), constant_keys AS (
  SELECT key, CAST(value_long AS BIGINT) AS value_long, CAST(NULL AS DOUBLE) AS value_double FROM ({snapshot_keys})
  UNION ALL SELECT key, value_long, value_double FROM ({coupon_metric_keys})
)
SELECT r.as_of - 1 AS report_date, k.key, k.value_long, k.value_double FROM runs r CROSS JOIN constant_keys k
UNION ALL SELECT as_of - 1, key, CAST(value_long AS BIGINT), CAST(NULL AS DOUBLE) FROM churn_long
UNION ALL SELECT as_of - 1, period || '_new_signups_without_coupon', w, CAST(NULL AS DOUBLE) FROM sp
UNION ALL SELECT as_of - 1, period || '_new_signups_with_coupon', c, CAST(NULL AS DOUBLE) FROM sp
UNION ALL SELECT as_of - 1, period || '_total_new_signups', t, CAST(NULL AS DOUBLE) FROM sp
