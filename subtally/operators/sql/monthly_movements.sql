-- Subscribers at both ends of each month from {first} to {last}, each end found from all records up to it.
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', DATE '{first}'), date_trunc('month', DATE '{last}'), INTERVAL 1 MONTH)) AS DATE) AS month
), c AS (
  SELECT DISTINCT email, status, status_date AS day FROM signup_churn
  WHERE email IS NOT NULL AND status_date IS NOT NULL AND status IN ('Conversion', 'Past Due', 'Canceled')
), people AS (
  SELECT month, email,
    arg_max(status <> 'Canceled', (day, status = 'Canceled')) FILTER (day < month) AS before,
    arg_max(status <> 'Canceled', (day, status = 'Canceled')) AS after,
    coalesce(bool_or(status <> 'Canceled') FILTER (day < month), false) AS known
  FROM months JOIN c ON day < month + INTERVAL 1 MONTH GROUP BY 1, 2
), counts AS (
  SELECT month, count_if(before) AS opening, count_if(after AND before IS NOT TRUE AND NOT known) AS gained,
    count_if(after AND before IS NOT TRUE AND known) AS won_back, count_if(before AND NOT after) AS lost, count_if(after) AS closing
  FROM people GROUP BY 1
)
SELECT month, CAST(coalesce(opening, 0) AS BIGINT) AS opening, CAST(coalesce(gained, 0) AS BIGINT) AS gained,
  CAST(coalesce(won_back, 0) AS BIGINT) AS won_back, CAST(coalesce(lost, 0) AS BIGINT) AS lost,
  CAST(coalesce(closing, 0) AS BIGINT) AS closing, CAST(lost AS DOUBLE) / nullif(opening, 0) AS churn_rate
FROM months LEFT JOIN counts USING (month)
