-- Distinct status dates with their MM/DD/YYYY label.
SELECT DISTINCT status_date, strftime(status_date, '%m/%d/%Y') AS label
FROM signup_churn WHERE status_date IS NOT NULL
