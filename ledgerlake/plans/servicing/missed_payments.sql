-- The due loans without a payment on the reporting date.
SELECT loan_id, currency, monthly_emi, due_day, (
    SELECT max(payment_date) FROM payments_silver AS p
    WHERE p.loan_reference_id = d.loan_id AND status = 'SETTLED'
      AND payment_date < DATE '2024-07-28'
) AS last_settled_date
FROM due_loans AS d
WHERE pool = 'due' AND loan_id NOT IN (
    SELECT loan_reference_id FROM payments_silver WHERE payment_date = DATE '2024-07-28'
)
