-- Each payment against its loan's instalment.
SELECT p.transaction_id, p.loan_reference_id, p.status, p.amount, l.monthly_emi,
       CASE sign(p.amount - l.monthly_emi)
           WHEN -1 THEN 'under' WHEN 0 THEN 'exact' WHEN 1 THEN 'over' ELSE 'unknown'
       END AS payment_class,
       p.amount / l.monthly_emi AS emi_ratio
FROM payments_silver AS p
LEFT JOIN loans_silver AS l ON l.loan_id = p.loan_reference_id AND l.currency = p.currency
