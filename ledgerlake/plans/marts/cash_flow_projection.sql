-- The unpaid part of every instalment, by the month in which it is due.
SELECT currency,
       if(due_date < DATE '2024-07-28', 'overdue', strftime(due_date, '%Y-%m')) AS due_period,
       count(*) AS instalments, sum(unpaid)::DECIMAL(28, 2) AS amount,
       sum(if(loan_status = 'Default', unpaid, 0))::DECIMAL(28, 2) AS defaulted_amount
FROM (
    SELECT *, least(cumulative_due - paid, amount_due) AS unpaid
    FROM repayment_schedule
    JOIN loan_state USING (loan_id, currency)
)
WHERE unpaid > 0
GROUP BY currency, due_period
