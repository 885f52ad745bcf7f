-- Distinct emails per signup code, and those of them with any Conversion record; the percentage rounds halves up.
WITH t AS (SELECT DISTINCT coupon_code, email FROM trial_signups WHERE email IS NOT NULL),
n AS (
  SELECT coupon_code, count(*) AS total_trials,
    count(*) FILTER (email IN (SELECT email FROM signup_churn WHERE status = 'Conversion' AND email IS NOT NULL)) AS total_conversions
  FROM t GROUP BY coupon_code
)
SELECT coupon_code, total_trials, total_conversions,
  CAST(((20000 * total_conversions + total_trials) // (2 * total_trials)) / 100 AS DECIMAL(5, 2)) AS percent_converted
FROM n
