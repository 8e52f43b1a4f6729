-- The clean payments as the text of their CSV fields.
SELECT transaction_id, loan_reference_id, amount::VARCHAR AS amount, currency, customer_location,
       payment_channel, status,
       strftime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') AS transaction_timestamp
FROM payments_silver
