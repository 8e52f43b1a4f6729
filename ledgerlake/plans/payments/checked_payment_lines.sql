-- Each distinct payment line with the fields that fail their tests, in order.
SELECT *, list_filter([
    {field: 'transaction_id', raw: transaction_id, ok: trim(transaction_id, ' ') <> ''},
    {field: 'loan_reference_id', raw: loan_reference_id, ok: trim(loan_reference_id, ' ') <> ''},
    {field: 'amount', raw: amount,
     ok: regexp_full_match(amount, ' *\d{1,12}(\.\d{1,2})? *') AND regexp_matches(amount, '[1-9]')},
    {field: 'currency', raw: currency, ok: trim(currency, ' ') <> ''},
    {field: 'status', raw: status,
     ok: upper(trim(status, ' ')) IN ('SETTLED', 'FAILED', 'PENDING')},
    {field: 'transaction_timestamp', raw: transaction_timestamp,
     ok: strftime(paid_at, '%Y-%m-%d %H:%M:%S') = trim(transaction_timestamp, ' ')
         AND year(paid_at) BETWEEN 1900 AND 2099}
], lambda test: test.ok IS NOT TRUE) AS failures
FROM (
    SELECT DISTINCT *,
           try_strptime(trim(transaction_timestamp, ' '), '%Y-%m-%d %H:%M:%S') AS paid_at
    FROM payments_bronze
)
