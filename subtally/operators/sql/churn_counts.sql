-- Exact churn counts at run date {as_of}: distinct emails per status and recency period.
SELECT
  count(DISTINCT CASE WHEN status = 'Conversion' THEN email END) AS churn_conversion_all,
  count(DISTINCT CASE WHEN status = 'Canceled' THEN email END) AS churn_canceled_all,
  count(DISTINCT CASE WHEN status = 'None' THEN email END) AS churn_none_all,
  count(DISTINCT CASE WHEN status = 'New Signup' THEN email END) AS churn_new_signup_all,
  count(DISTINCT CASE WHEN status_date >= DATE '{as_of}' - 7 THEN email END) AS churn_past_due_all,
  count(DISTINCT CASE WHEN status = 'Conversion' AND status_date >= DATE '{as_of}' - 7 AND status_date < DATE '{as_of}' THEN email END) AS churn_conversion_week,
  count(DISTINCT CASE WHEN status = 'Canceled' AND status_date >= DATE '{as_of}' - 7 AND status_date < DATE '{as_of}' THEN email END) AS churn_canceled_week,
  count(DISTINCT CASE WHEN status = 'None' AND status_date >= DATE '{as_of}' - 7 AND status_date < DATE '{as_of}' THEN email END) AS churn_none_week,
  count(DISTINCT CASE WHEN status = 'New Signup' AND status_date >= DATE '{as_of}' - 7 AND status_date < DATE '{as_of}' THEN email END) AS churn_new_signup_week,
  count(DISTINCT CASE WHEN status_date >= DATE '{as_of}' - 7 AND status_date < DATE '{as_of}' THEN email END) AS churn_past_due_week,
  count(DISTINCT CASE WHEN status = 'Conversion' AND status_date >= CAST(DATE '{as_of}' - INTERVAL 1 MONTH AS DATE) AND status_date < DATE '{as_of}' THEN email END) AS churn_conversion_month,
  count(DISTINCT CASE WHEN status = 'Canceled' AND status_date >= CAST(DATE '{as_of}' - INTERVAL 1 MONTH AS DATE) AND status_date < DATE '{as_of}' THEN email END) AS churn_canceled_month,
  count(DISTINCT CASE WHEN status = 'None' AND status_date >= CAST(DATE '{as_of}' - INTERVAL 1 MONTH AS DATE) AND status_date < DATE '{as_of}' THEN email END) AS churn_none_month,
  count(DISTINCT CASE WHEN status = 'New Signup' AND status_date >= CAST(DATE '{as_of}' - INTERVAL 1 MONTH AS DATE) AND status_date < DATE '{as_of}' THEN email END) AS churn_new_signup_month,
  count(DISTINCT CASE WHEN status_date >= CAST(DATE '{as_of}' - INTERVAL 1 MONTH AS DATE) AND status_date < DATE '{as_of}' THEN email END) AS churn_past_due_month
FROM signup_churn
WHERE email IS NOT NULL
