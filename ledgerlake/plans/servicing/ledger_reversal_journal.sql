-- Each payment's credit as it stood on every day on which it was reported, posted where it changed.
WITH standing AS (
    SELECT transaction_id, loan_reference_id AS loan_id, posting_date,
           CASE WHEN p.status = 'SETTLED' AND p.currency = l.currency
                THEN {event_time: transaction_timestamp, currency: l.currency, amount: amount}
           END AS credit
    FROM (
        SELECT DISTINCT transaction_id, loan_reference_id, landed_at::DATE AS posting_date
        FROM valid_payment_lines
    )
    JOIN valid_payment_lines AS p USING (transaction_id, loan_reference_id)
    LEFT JOIN loans_silver AS l ON l.loan_id = loan_reference_id
    WHERE p.landed_at::DATE <= posting_date
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, loan_reference_id, posting_date ORDER BY precedence
    ) = 1
), changes AS (
    SELECT *, lag(credit) OVER (PARTITION BY transaction_id, loan_id ORDER BY posting_date) AS former
    FROM standing
    QUALIFY credit IS DISTINCT FROM former
)
SELECT loan_id, transaction_id, posting_date, 'credit' AS entry_type, credit.event_time,
       credit.currency, -credit.amount AS amount
FROM changes WHERE credit IS NOT NULL
UNION ALL
SELECT loan_id, transaction_id, posting_date, 'reversal', former.*
FROM changes WHERE former IS NOT NULL
