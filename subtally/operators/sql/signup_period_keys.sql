-- The nine signup metric keys at {as_of}.
WITH periods AS ({signup_periods})
SELECT period || '_new_signups_without_coupon' AS key, new_signups_without_coupon AS value_long FROM periods
UNION ALL SELECT period || '_new_signups_with_coupon', new_signups_with_coupon FROM periods
UNION ALL SELECT period || '_total_new_signups', total_new_signups FROM periods
