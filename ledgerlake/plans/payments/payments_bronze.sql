-- Every payment record as text, without the file path and the load time.
SELECT nullif(transaction_id, '') AS transaction_id,
       nullif(loan_reference_id, '') AS loan_reference_id, nullif(amount, '') AS amount,
       nullif(currency, '') AS currency, nullif(customer_location, '') AS customer_location,
       nullif(payment_channel, '') AS payment_channel, nullif(status, '') AS status,
       nullif(transaction_timestamp, '') AS transaction_timestamp, source_file, line_number,
       make_timestamp(epoch_us(r.landed_at)) AS landed_at,
       make_timestamp(epoch_us(r.landed_at))::DATE AS landing_date
FROM payment_records AS r
