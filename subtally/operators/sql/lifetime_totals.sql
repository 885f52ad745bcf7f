-- The subscriber totals at the end of each day from {first} to {last}, each day counted from all rows up to it.
WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)) AS DATE) AS snapshot_date
), s AS (
  SELECT DISTINCT email, CAST(signup_date AS DATE) AS day FROM trial_signups WHERE email IS NOT NULL AND signup_date IS NOT NULL
), c AS (
  SELECT DISTINCT email, status, status_date AS day FROM signup_churn WHERE email IS NOT NULL AND status_date IS NOT NULL
), seen AS (
  SELECT snapshot_date, count(DISTINCT email) AS total, count(DISTINCT CASE WHEN trial THEN email END) AS trials
  FROM days JOIN (SELECT email, day, true AS trial FROM s UNION ALL SELECT email, day, false FROM c) e ON e.day <= snapshot_date GROUP BY 1
), ranked AS (
  SELECT snapshot_date, email, status, bool_or(status = 'Conversion') OVER (PARTITION BY snapshot_date, email) AS converted,
    row_number() OVER (PARTITION BY snapshot_date, email ORDER BY day DESC,
      CASE status WHEN 'Canceled' THEN 1 WHEN 'Past Due' THEN 2 ELSE 3 END) AS place
  FROM days JOIN c ON c.day <= snapshot_date AND status IN ('Conversion', 'Past Due', 'Canceled')
), standing AS (
  SELECT snapshot_date, count_if(status = 'Conversion') AS active, count_if(status = 'Past Due') AS past_due,
    count_if(status = 'Canceled') AS canceled, count_if(status = 'Canceled' AND converted) AS after_trial
  FROM ranked WHERE place = 1 GROUP BY 1
)
SELECT snapshot_date, coalesce(total, 0) AS total, coalesce(trials, 0) AS trials,
  CAST(coalesce(active, 0) AS BIGINT) AS active_subscriptions, CAST(coalesce(past_due, 0) AS BIGINT) AS past_due_subscriptions,
  CAST(coalesce(canceled, 0) AS BIGINT) AS cancelled_subscriptions, CAST(coalesce(after_trial, 0) AS BIGINT) AS cancel_after_trial,
  CAST(coalesce(canceled - after_trial, 0) AS BIGINT) AS cancel_during_trial
FROM days LEFT JOIN seen USING (snapshot_date) LEFT JOIN standing USING (snapshot_date)
