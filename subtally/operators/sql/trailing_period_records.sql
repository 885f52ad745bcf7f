-- Status records tagged with each trailing period (week, month) before {as_of} that they fall in.
SELECT 'week' AS period, email, status, status_date FROM signup_churn
WHERE status_date >= DATE '{as_of}' - 7 AND status_date < DATE '{as_of}'
UNION ALL
SELECT 'month' AS period, email, status, status_date FROM signup_churn
WHERE status_date >= CAST(DATE '{as_of}' - INTERVAL 1 MONTH AS DATE) AND status_date < DATE '{as_of}'
