-- Every valid report of a payment, cleaned, with its precedence among that payment's reports.
SELECT *, row_number() OVER (
    PARTITION BY transaction_id, loan_reference_id
    ORDER BY status = 'PENDING', landed_at DESC, source_file DESC, line_number DESC
) AS precedence
FROM (
    SELECT upper(trim(transaction_id, ' ')) AS transaction_id,
           trim(loan_reference_id, ' ') AS loan_reference_id,
           try_cast(amount AS DECIMAL(18, 2)) AS amount, upper(trim(currency, ' ')) AS currency,
           nullif(trim(customer_location, ' '), '') AS customer_location,
           coalesce(nullif(trim(payment_channel, ' '), ''), 'UNKNOWN') AS payment_channel,
           upper(trim(status, ' ')) AS status, paid_at AS transaction_timestamp,
           paid_at::DATE AS payment_date, landed_at, source_file, line_number
    FROM checked_payment_lines
    WHERE len(failures) = 0
)
