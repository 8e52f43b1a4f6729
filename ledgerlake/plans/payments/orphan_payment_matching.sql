-- Each settled payment on an unknown loan, held against every loan in its currency.
WITH orphans AS (
    SELECT * FROM payments_silver
    WHERE status = 'SETTLED' AND loan_reference_id NOT IN (SELECT loan_id FROM loans_silver)
), possible AS (
    SELECT transaction_id, loan_reference_id, payment_date, loan_id,
           lower(loan_id) = lower(loan_reference_id) AS by_reference
    FROM orphans
    JOIN loans_silver USING (currency)
    WHERE by_reference
       OR (abs(day(origination_date) - day(payment_date)) NOT BETWEEN 4 AND 26
           AND payment_date - origination_date > 25
           AND list_min([abs(monthly_emi * m - amount) FOR m IN [0.5, 1, 1.2, 2]]) < 0.01)
    QUALIFY by_reference = max(by_reference) OVER (PARTITION BY transaction_id, loan_reference_id)
), measured AS (
    SELECT transaction_id, loan_reference_id, loan_id, by_reference,
           min(abs(due_date - payment_date)) AS distance
    FROM possible
    JOIN repayment_schedule USING (loan_id)
    GROUP BY ALL
)
SELECT transaction_id, loan_reference_id, currency, amount,
       CASE max(by_reference) WHEN true THEN 'reference' WHEN false THEN 'amount' ELSE 'none' END
           AS match_basis,
       count(loan_id) AS candidates,
       first(loan_id ORDER BY distance, loan_id) AS suggested_loan_id,
       min(distance)::INTEGER AS days_from_due
FROM orphans
LEFT JOIN measured USING (transaction_id, loan_reference_id)
GROUP BY ALL
