-- Signup splits per period for every run date from {first} to {last}, by brute force.
WITH runs AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)
), s AS (
  SELECT CAST(signup_date AS DATE) AS d, coupon_code IS NULL OR coupon_code = 'No Coupon Code' AS without
  FROM trial_signups
)
SELECT r.as_of, p.period,
  CAST(sum(CASE WHEN s.without THEN 1 WHEN NOT s.without THEN 0 END) AS BIGINT) AS new_signups_without_coupon,
  CAST(sum(CASE WHEN NOT s.without THEN 1 WHEN s.without THEN 0 END) AS BIGINT) AS new_signups_with_coupon,
  CAST(count(s.d) AS BIGINT) AS total_new_signups
FROM runs r CROSS JOIN (VALUES ('all'), ('last_week'), ('last_month')) p(period)
LEFT JOIN s ON (p.period = 'all' AND s.d <= r.as_of - 1)
  OR (p.period = 'last_week' AND s.d >= r.as_of - 7 AND s.d < r.as_of)
  OR (p.period = 'last_month' AND s.d >= CAST(r.as_of - INTERVAL 1 MONTH AS DATE) AND s.d < r.as_of)
GROUP BY r.as_of, p.period
