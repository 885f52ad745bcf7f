-- Every stored status record as stored.
SELECT email, status, status_date FROM signup_churn
