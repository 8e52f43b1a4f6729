-- Instalments due and cash collected per day and currency.
WITH entries AS (
    SELECT due_date AS collection_date, currency, amount_due FROM repayment_schedule
    UNION ALL BY NAME
    SELECT payment_date AS collection_date, currency, amount, loan_reference_id
    FROM payments_silver WHERE status = 'SETTLED'
), days AS (
    SELECT collection_date, currency, count(amount_due) AS instalments_due,
           coalesce(sum(amount_due), 0)::DECIMAL(28, 2) AS expected_amount,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS collected_amount,
           count(DISTINCT loan_reference_id) AS paying_loans
    FROM entries
    WHERE collection_date <= DATE '2024-07-28'
    GROUP BY collection_date, currency
)
SELECT d.*, collected_amount / if(d.currency = 'USD', 1, c.rate) AS collected_usd,
       collected_amount / nullif(expected_amount, 0) AS collection_rate
FROM days AS d
LEFT JOIN fx_rate_calendar AS c ON c.currency = d.currency AND c.calendar_date = d.collection_date
