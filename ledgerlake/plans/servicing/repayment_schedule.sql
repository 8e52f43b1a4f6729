-- Every instalment of every loan.
SELECT loan_id, n::INTEGER AS instalment_number,
       (origination_date + to_months(n::INTEGER))::DATE AS due_date, currency,
       monthly_emi AS amount_due, (monthly_emi * n)::DECIMAL(18, 2) AS cumulative_due
FROM (SELECT *, unnest(generate_series(1, term_months)) AS n FROM loans_silver)
