-- Originations and credits as signed events.
SELECT loan_id, 'origination' AS event_type, loan_id AS event_id,
       origination_date::TIMESTAMP AS event_time, currency,
       (monthly_emi * term_months)::DECIMAL(18, 2) AS amount
FROM loans_silver
UNION ALL
SELECT loan_id, 'payment', transaction_id, transaction_timestamp, currency, -amount
FROM loan_credits
