-- Each loan's balance after every event.
SELECT loan_id, row_number() OVER events AS event_number, event_type, event_id, event_time, amount,
       (sum(amount) OVER events)::DECIMAL(28, 2) AS balance
FROM loan_ledger
WINDOW events AS (
    PARTITION BY loan_id ORDER BY event_time, event_type = 'payment', event_id
    ROWS UNBOUNDED PRECEDING
)
