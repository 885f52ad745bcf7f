-- Four metric keys per coupon code, from its greatest rate row.
WITH conv AS ({coupon_conversion_rows}),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY coupon_code
      ORDER BY total_trials DESC NULLS LAST, total_conversions DESC NULLS LAST,
               percent_converted DESC NULLS LAST) AS rn
    FROM conv) WHERE rn = 1
)
SELECT coupon_code || '_coupon_active_subscriptions' AS key, CAST(coupon_active_subscriptions AS BIGINT) AS value_long, CAST(NULL AS DOUBLE) AS value_double FROM best
UNION ALL SELECT coupon_code || '_total_trials', CAST(total_trials AS BIGINT), CAST(NULL AS DOUBLE) FROM best
UNION ALL SELECT coupon_code || '_total_conversions', CAST(total_conversions AS BIGINT), CAST(NULL AS DOUBLE) FROM best
UNION ALL SELECT coupon_code || '_conversion_rate', CAST(NULL AS BIGINT), CAST(percent_converted AS DOUBLE) FROM best
