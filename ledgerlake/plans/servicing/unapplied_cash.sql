-- Settled cash through the reporting date that no loan's balance takes.
SELECT p.loan_reference_id, p.currency,
       CASE WHEN l.currency IS NULL THEN 'unknown_loan'
            WHEN l.currency <> p.currency THEN 'wrong_currency'
            ELSE 'overpaid' END AS reason,
       (sum(amount) - if(l.currency = p.currency, min(monthly_emi * term_months), 0))
           ::DECIMAL(28, 2) AS unapplied,
       max(payment_date) AS last_paid_on
FROM payments_silver AS p
LEFT JOIN loans_silver AS l ON l.loan_id = p.loan_reference_id
WHERE p.status = 'SETTLED' AND payment_date <= DATE '2024-07-28'
GROUP BY p.loan_reference_id, p.currency, l.currency
HAVING unapplied > 0
