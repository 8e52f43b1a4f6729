-- Distinct outcomes per channel in each of the four windows that they fall in.
SELECT time_bucket(INTERVAL 6 HOURS, transaction_timestamp) - to_hours(6 * back) AS window_start,
       payment_channel, count(*) AS outcomes, count(*) FILTER (status = 'FAILED') AS failures,
       failures / outcomes AS failure_rate, outcomes >= 5 AND 2 * failures >= outcomes AS alert
FROM (
    SELECT DISTINCT transaction_id, loan_reference_id, status, payment_channel,
                    transaction_timestamp, unnest(range(4)) AS back
    FROM valid_payment_lines
    WHERE status <> 'PENDING'
)
GROUP BY window_start, payment_channel
