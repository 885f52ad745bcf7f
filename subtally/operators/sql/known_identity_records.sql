-- Status records that carry an email.
SELECT email, status, status_date FROM signup_churn WHERE email IS NOT NULL
