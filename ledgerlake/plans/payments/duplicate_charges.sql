-- Settled payments within ten minutes of the one before with the same loan and amount.
SELECT transaction_id, loan_reference_id, currency, amount, transaction_timestamp,
       lag(transaction_id) OVER series AS previous_transaction_id,
       date_diff('second', lag(transaction_timestamp) OVER series, transaction_timestamp)
           AS gap_seconds
FROM payments_silver
WHERE status = 'SETTLED'
WINDOW series AS (
    PARTITION BY loan_reference_id, currency, amount ORDER BY transaction_timestamp, transaction_id
)
QUALIFY gap_seconds <= 600
