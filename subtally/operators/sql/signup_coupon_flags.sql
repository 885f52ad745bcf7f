-- Every signup with its with-coupon flag.
SELECT signup_id, coupon_code, NOT (coupon_code IS NULL OR coupon_code = 'No Coupon Code') AS with_coupon
FROM trial_signups
