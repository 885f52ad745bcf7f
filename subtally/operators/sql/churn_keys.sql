-- The fifteen churn metric keys at {as_of}.
WITH c AS ({churn_counts})
SELECT unnest(['churn_conversion_all', 'churn_canceled_all', 'churn_none_all', 'churn_new_signup_all',
               'churn_past_due_all', 'churn_conversion_week', 'churn_canceled_week', 'churn_none_week',
               'churn_new_signup_week', 'churn_past_due_week', 'churn_conversion_month',
               'churn_canceled_month', 'churn_none_month', 'churn_new_signup_month',
               'churn_past_due_month']) AS key,
       unnest([churn_conversion_all, churn_canceled_all, churn_none_all, churn_new_signup_all,
               churn_past_due_all, churn_conversion_week, churn_canceled_week, churn_none_week,
               churn_new_signup_week, churn_past_due_week, churn_conversion_month,
               churn_canceled_month, churn_none_month, churn_new_signup_month,
               churn_past_due_month]) AS value_long
FROM c
