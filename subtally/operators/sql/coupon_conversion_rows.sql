-- Each counted coupon code beside every rate row of exactly that code.
WITH counts AS ({coupon_active_counts})
SELECT c.coupon_code, c.coupon_active_subscriptions, r.total_trials, r.total_conversions, r.percent_converted
FROM counts c JOIN coupon_rates r ON r.coupon_code = c.coupon_code
