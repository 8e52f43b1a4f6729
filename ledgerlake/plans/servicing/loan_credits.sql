-- The settled payments that have the id and currency of a loan.
SELECT l.loan_id, l.currency, p.transaction_id, p.transaction_timestamp, p.payment_date, p.amount
FROM payments_silver AS p
JOIN loans_silver AS l ON l.loan_id = p.loan_reference_id AND l.currency = p.currency
WHERE p.status = 'SETTLED'
