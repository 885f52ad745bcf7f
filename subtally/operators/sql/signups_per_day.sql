-- Trial signups per calendar day, split by coupon.
SELECT CAST(signup_date AS DATE) AS signup_day,
  CAST(count(*) FILTER (WHERE coupon_code IS NULL OR coupon_code = 'No Coupon Code') AS BIGINT) AS without_coupon,
  CAST(count(*) FILTER (WHERE NOT (coupon_code IS NULL OR coupon_code = 'No Coupon Code')) AS BIGINT) AS with_coupon,
  CAST(count(*) AS BIGINT) AS total
FROM trial_signups WHERE signup_date IS NOT NULL
GROUP BY 1
