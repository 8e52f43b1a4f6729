-- The hundred largest arrears in each currency.
SELECT s.currency,
       (row_number() OVER (
           PARTITION BY s.currency ORDER BY billed - paid DESC, days_past_due DESC, loan_id
       ))::INTEGER AS work_rank,
       loan_id, (billed - paid)::DECIMAL(18, 2) AS arrears, days_past_due, loan_status, email, phone
FROM loan_state AS s
JOIN loans_silver USING (loan_id)
JOIN (
    SELECT loan_id, sum(amount_due) AS billed FROM repayment_schedule
    WHERE due_date < DATE '2024-07-28' GROUP BY loan_id
) USING (loan_id)
WHERE billed > paid
QUALIFY work_rank <= 100
