-- Churn counts for every run date from {first} to {last}, by brute force over run dates x records.
WITH runs AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)
), known AS (
  SELECT email, status, status_date FROM signup_churn WHERE email IS NOT NULL
), bounds AS (
  SELECT as_of, as_of - 7 AS wk, CAST(as_of - INTERVAL 1 MONTH AS DATE) AS mo FROM runs
)
SELECT b.as_of,
  count(DISTINCT CASE WHEN status = 'Conversion' THEN email END) AS churn_conversion_all,
  count(DISTINCT CASE WHEN status = 'Canceled' THEN email END) AS churn_canceled_all,
  count(DISTINCT CASE WHEN status = 'None' THEN email END) AS churn_none_all,
  count(DISTINCT CASE WHEN status = 'New Signup' THEN email END) AS churn_new_signup_all,
  count(DISTINCT CASE WHEN status_date >= wk THEN email END) AS churn_past_due_all,
  count(DISTINCT CASE WHEN status = 'Conversion' AND status_date >= wk AND status_date < b.as_of THEN email END) AS churn_conversion_week,
  count(DISTINCT CASE WHEN status = 'Canceled' AND status_date >= wk AND status_date < b.as_of THEN email END) AS churn_canceled_week,
  count(DISTINCT CASE WHEN status = 'None' AND status_date >= wk AND status_date < b.as_of THEN email END) AS churn_none_week,
  count(DISTINCT CASE WHEN status = 'New Signup' AND status_date >= wk AND status_date < b.as_of THEN email END) AS churn_new_signup_week,
  count(DISTINCT CASE WHEN status_date >= wk AND status_date < b.as_of THEN email END) AS churn_past_due_week,
  count(DISTINCT CASE WHEN status = 'Conversion' AND status_date >= mo AND status_date < b.as_of THEN email END) AS churn_conversion_month,
  count(DISTINCT CASE WHEN status = 'Canceled' AND status_date >= mo AND status_date < b.as_of THEN email END) AS churn_canceled_month,
  count(DISTINCT CASE WHEN status = 'None' AND status_date >= mo AND status_date < b.as_of THEN email END) AS churn_none_month,
  count(DISTINCT CASE WHEN status = 'New Signup' AND status_date >= mo AND status_date < b.as_of THEN email END) AS churn_new_signup_month,
  count(DISTINCT CASE WHEN status_date >= mo AND status_date < b.as_of THEN email END) AS churn_past_due_month
FROM bounds b LEFT JOIN known k ON TRUE
GROUP BY b.as_of
