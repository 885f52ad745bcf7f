-- Per month of first signup before {as_of}: how many had converted or canceled by the end of each later month.
WITH p AS (
  SELECT email, min(CAST(signup_date AS DATE)) AS start FROM trial_signups
  WHERE email IS NOT NULL AND CAST(signup_date AS DATE) < DATE '{as_of}' GROUP BY email
), grid AS (
  SELECT p.email, p.start, date_trunc('month', p.start) AS cohort_month, unnest(generate_series(0,
    date_diff('month', date_trunc('month', p.start), date_trunc('month', DATE '{as_of}' - 1)))) AS months_since
  FROM p
), marked AS (
  SELECT g.*, s.status FROM grid g LEFT JOIN (SELECT DISTINCT email, status, status_date FROM signup_churn) s
    ON s.email = g.email AND s.status IN ('Conversion', 'Canceled') AND s.status_date >= g.start AND s.status_date < DATE '{as_of}'
    AND s.status_date < g.cohort_month + to_months(CAST(g.months_since AS INTEGER) + 1)
)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(months_since AS INTEGER) AS months_since, count(DISTINCT email) AS subscribers,
  count(DISTINCT CASE WHEN status = 'Conversion' THEN email END) AS converted,
  count(DISTINCT CASE WHEN status = 'Canceled' THEN email END) AS canceled
FROM marked GROUP BY 1, 2
