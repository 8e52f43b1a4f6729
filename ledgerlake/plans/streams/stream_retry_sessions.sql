-- Each loan's attempts, cut at every gap of more than half an hour.
WITH gaps AS (
    SELECT *, transaction_timestamp - lag(transaction_timestamp) OVER (
        PARTITION BY loan_reference_id ORDER BY transaction_timestamp
    ) AS gap
    FROM valid_payment_lines
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1800 SECONDS) OVER (
        PARTITION BY loan_reference_id ORDER BY transaction_timestamp
    ) AS session_number
    FROM gaps
)
SELECT loan_reference_id, min(transaction_timestamp) AS session_start,
       max(transaction_timestamp) AS session_end, count(DISTINCT transaction_id) AS attempts,
       count(DISTINCT transaction_id) FILTER (status = 'FAILED') AS failed_attempts,
       count(DISTINCT payment_channel) AS channels, bool_or(status = 'SETTLED') AS any_settled
FROM numbered
GROUP BY loan_reference_id, session_number
