-- Each received metric beside its value on the previous report date that has the same key.
WITH m AS ({latest_document_metrics})
SELECT report_date, key, value_long, value_double,
  lag(report_date) OVER (PARTITION BY key ORDER BY report_date) AS previous_report_date,
  value_long - lag(value_long) OVER (PARTITION BY key ORDER BY report_date) AS change_long,
  value_double - lag(value_double) OVER (PARTITION BY key ORDER BY report_date) AS change_double
FROM m
