-- Each rate row with whether its stored percentage is within half a hundredth of its own counts.
SELECT coupon_code, total_trials, total_conversions, percent_converted,
  CASE WHEN total_trials > 0 THEN
    2 * abs(CAST(percent_converted * 100 AS BIGINT) * total_trials - total_conversions * 10000) <= total_trials
  END AS agrees
FROM coupon_rates
