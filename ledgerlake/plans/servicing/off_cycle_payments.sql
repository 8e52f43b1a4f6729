-- The payments made when their loan was not due.
SELECT transaction_id, loan_reference_id, payment_date, p.status, amount,
       abs(day(payment_date) - day(origination_date))::INTEGER AS day_gap,
       (payment_date - origination_date)::INTEGER AS age_days
FROM payments_silver AS p
JOIN loans_silver AS l ON l.loan_id = p.loan_reference_id
WHERE day_gap BETWEEN 4 AND 26 OR age_days <= 25
