-- Distinct non-NULL emails per coupon code.
SELECT coupon_code, CAST(count(DISTINCT email) AS BIGINT) AS coupon_active_subscriptions
FROM coupon_activity WHERE email IS NOT NULL GROUP BY coupon_code
