-- Trial signups without and with a coupon: through {as_of} - 1 ('all'), the trailing week and month.
WITH s AS (
  SELECT CAST(signup_date AS DATE) AS d,
         coupon_code IS NULL OR coupon_code = 'No Coupon Code' AS without
  FROM trial_signups
), tagged AS (
  SELECT 'all' AS period, * FROM s WHERE d <= DATE '{as_of}' - 1
  UNION ALL
  SELECT 'last_week' AS period, * FROM s WHERE d >= DATE '{as_of}' - 7 AND d < DATE '{as_of}'
  UNION ALL
  SELECT 'last_month' AS period, * FROM s
  WHERE d >= CAST(DATE '{as_of}' - INTERVAL 1 MONTH AS DATE) AND d < DATE '{as_of}'
), periods AS (
  SELECT * FROM (VALUES ('all'), ('last_week'), ('last_month')) p(period)
)
SELECT p.period,
  CAST(sum(CASE WHEN t.without THEN 1 WHEN NOT t.without THEN 0 END) AS BIGINT) AS new_signups_without_coupon,
  CAST(sum(CASE WHEN NOT t.without THEN 1 WHEN t.without THEN 0 END) AS BIGINT) AS new_signups_with_coupon,
  CAST(count(t.period) AS BIGINT) AS total_new_signups
FROM periods p LEFT JOIN tagged t ON t.period = p.period
GROUP BY p.period
