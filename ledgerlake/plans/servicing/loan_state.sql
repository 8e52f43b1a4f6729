-- Each loan's standing on the reporting date.
SELECT loan_id, currency, total_due, paid, outstanding, next_due_date, days_past_due, loan_status
FROM daily_loan_state
WHERE as_of = DATE '2024-07-28'
