-- The overlap of each credit's stretch of the total paid with each instalment's stretch.
WITH stretches AS (
    SELECT *, sum(amount) OVER (
        PARTITION BY loan_id ORDER BY transaction_timestamp, transaction_id ROWS UNBOUNDED PRECEDING
    ) AS paid
    FROM loan_credits
), slots AS (
    SELECT loan_id, instalment_number, due_date, cumulative_due - amount_due AS low,
           cumulative_due AS high
    FROM repayment_schedule
    UNION ALL
    SELECT loan_id, 0, NULL, monthly_emi * term_months, NULL FROM loans_silver
)
SELECT loan_id, transaction_id, instalment_number,
       (least(paid, high) - greatest(paid - amount, low))::DECIMAL(18, 2) AS allocated, due_date,
       (payment_date - due_date)::INTEGER AS days_late
FROM stretches
JOIN slots USING (loan_id)
WHERE allocated > 0
