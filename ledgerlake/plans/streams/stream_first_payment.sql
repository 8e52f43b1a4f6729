-- Each origination's first settled payment within 45 days.
SELECT l.loan_id, l.origination_date, min(p.transaction_timestamp) AS first_paid_at,
       (min(p.payment_date) - l.origination_date)::INTEGER AS days_to_first_payment
FROM valid_loan_lines AS l
LEFT JOIN valid_payment_lines AS p
    ON p.loan_reference_id = l.loan_id AND p.status = 'SETTLED'
    AND p.payment_date BETWEEN l.origination_date AND l.origination_date + 45
GROUP BY l.loan_id, l.origination_date
