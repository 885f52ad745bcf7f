-- Per record with an email: the email under each counted status and under activity since {as_of} - 7.
SELECT email, status, status_date,
  CASE WHEN status = 'Conversion' THEN email END AS conversion_email,
  CASE WHEN status = 'Canceled' THEN email END AS canceled_email,
  CASE WHEN status = 'None' THEN email END AS none_email,
  CASE WHEN status = 'New Signup' THEN email END AS new_signup_email,
  CASE WHEN status_date >= DATE '{as_of}' - 7 THEN email END AS recent_email
FROM signup_churn
WHERE email IS NOT NULL
