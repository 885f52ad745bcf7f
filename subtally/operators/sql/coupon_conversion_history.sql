-- Coupon counts and their latest rate rows before every run date from {first} to {last}, by brute force.
WITH runs AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)
), counts AS (
  SELECT r.as_of, h.coupon_code, count(DISTINCT h.email) AS coupon_active_subscriptions
  FROM runs r JOIN coupon_activity_history h ON h.activity_date < r.as_of
  WHERE h.coupon_code IS NOT NULL AND h.email IS NOT NULL GROUP BY 1, 2
), latest AS (
  SELECT r.as_of, h.coupon_code, max(h.as_of_date) AS as_of_date
  FROM runs r JOIN coupon_rates_history h ON h.as_of_date < r.as_of GROUP BY 1, 2
)
SELECT c.as_of, c.coupon_code, c.coupon_active_subscriptions, h.total_trials, h.total_conversions, h.percent_converted
FROM counts c JOIN latest l ON l.as_of = c.as_of AND l.coupon_code = c.coupon_code
JOIN coupon_rates_history h ON h.coupon_code = l.coupon_code AND h.as_of_date = l.as_of_date
