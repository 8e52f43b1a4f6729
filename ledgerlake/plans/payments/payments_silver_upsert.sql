-- The clean payments, and what the deliveries from July 2024 on did to each.
SELECT transaction_id, loan_reference_id, p.amount, p.currency, p.status, p.transaction_timestamp,
       p.landed_at, earlier.status AS previous_status,
       CASE WHEN earlier.status IS NULL THEN 'inserted'
            WHEN p.landed_at >= TIMESTAMP '2024-07-01' THEN 'updated'
            ELSE 'kept' END AS action
FROM payments_silver AS p
LEFT JOIN payments_before_july AS earlier USING (transaction_id, loan_reference_id)
