-- The final balance of every loan with a credit.
SELECT loan_id, currency, count(*) AS credits, sum(amount)::DECIMAL(28, 2) AS paid,
       greatest(min(monthly_emi * term_months) - sum(amount), 0)::DECIMAL(18, 2) AS outstanding,
       max(transaction_timestamp) AS last_paid_at
FROM loan_credits
JOIN loans_silver USING (loan_id, currency)
GROUP BY loan_id, currency
