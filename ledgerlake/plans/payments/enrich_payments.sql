-- Each payment with its loan's details.
SELECT p.transaction_id, p.loan_reference_id, p.amount, p.currency, p.status, l.monthly_emi,
       l.currency AS loan_currency, l.customer_location AS loan_location,
       l.loan_id IS NULL AS is_orphan,
       coalesce(l.currency <> p.currency, false) AS currency_mismatch
FROM payments_silver AS p
LEFT JOIN loans_silver AS l ON l.loan_id = p.loan_reference_id
