-- One row per mailbox seen before {as_of}: spellings, signups, coupons and latest status, each looked up by itself.
WITH s AS (
  SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mailbox
  FROM trial_signups WHERE signup_date < DATE '{as_of}'
), c AS (
  SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mailbox,
    translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS clean
  FROM signup_churn WHERE status_date < DATE '{as_of}'
), a AS (
  SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mailbox
  FROM coupon_activity_history WHERE activity_date < DATE '{as_of}'
), m AS (
  SELECT mailbox, count(DISTINCT email) AS spellings
  FROM (SELECT mailbox, email FROM s UNION ALL SELECT mailbox, email FROM c UNION ALL SELECT mailbox, email FROM a)
  WHERE mailbox <> '' GROUP BY 1
), f AS (
  SELECT mailbox, CAST(signup_date AS DATE) AS first_signup, coupon_code AS first_coupon FROM s
  QUALIFY row_number() OVER (PARTITION BY mailbox ORDER BY signup_date, signup_id, coupon_code NULLS FIRST) = 1
), l AS (
  SELECT mailbox, clean AS latest_status, status_date AS latest_status_date FROM c WHERE clean IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mailbox ORDER BY status_date DESC, clean) = 1
)
SELECT m.mailbox, spellings, coalesce(n.signups, 0) AS signups, first_signup, first_coupon, coalesce(k.coupons, 0) AS coupons,
  latest_status, latest_status_date, v.converted_on
FROM m LEFT JOIN f USING (mailbox) LEFT JOIN l USING (mailbox)
LEFT JOIN (SELECT mailbox, count(DISTINCT signup_id) AS signups FROM s GROUP BY 1) n USING (mailbox)
LEFT JOIN (SELECT mailbox, count(DISTINCT coupon_code) AS coupons FROM a GROUP BY 1) k USING (mailbox)
LEFT JOIN (SELECT mailbox, min(status_date) AS converted_on FROM c WHERE clean = 'conversion' GROUP BY 1) v USING (mailbox)
