-- Trial signups dated on or before {as_of} - 1.
SELECT signup_id, email, coupon_code, signup_date FROM trial_signups
WHERE CAST(signup_date AS DATE) <= DATE '{as_of}' - 1
