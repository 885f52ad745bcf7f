-- Per coupon and days to conversion before {as_of}: the trials still followed then, those converting, and the estimated share so far.
WITH t AS (
  SELECT coupon_code, email, min(CAST(signup_date AS DATE)) AS start FROM trial_signups
  WHERE email IS NOT NULL AND CAST(signup_date AS DATE) < DATE '{as_of}' GROUP BY 1, 2
), f AS (
  SELECT t.coupon_code, t.email, t.start, min(c.status_date) AS converted FROM t LEFT JOIN signup_churn c
    ON c.email = t.email AND c.status = 'Conversion' AND c.status_date >= t.start AND c.status_date < DATE '{as_of}'
  GROUP BY 1, 2, 3
), n AS (
  SELECT coupon_code, converted IS NOT NULL AS done, coalesce(converted, DATE '{as_of}' - 1) - start AS days FROM f
), k AS (
  SELECT e.coupon_code, e.days, count(*) AS at_risk, count_if(n.done AND n.days = e.days) AS conversions
  FROM (SELECT DISTINCT coupon_code, days FROM n WHERE done) e
  JOIN n ON n.coupon_code IS NOT DISTINCT FROM e.coupon_code AND n.days >= e.days GROUP BY 1, 2
)
SELECT a.coupon_code, CAST(a.days AS INTEGER) AS days, a.at_risk, CAST(a.conversions AS BIGINT) AS conversions,
  1 - product(1 - b.conversions / b.at_risk) AS converted_share
FROM k a JOIN k b ON a.coupon_code IS NOT DISTINCT FROM b.coupon_code AND b.days <= a.days GROUP BY 1, 2, 3, 4
