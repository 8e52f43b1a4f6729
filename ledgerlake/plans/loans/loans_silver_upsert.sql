-- The clean loans, and what the deliveries from May 2024 on did to each.
SELECT loan_id, origination_date, currency, email, risk_tier, internal_credit_score,
       principal_amount, term_months, monthly_emi, landed_at,
       CASE WHEN landed_at < TIMESTAMP '2024-05-01' THEN 'kept'
            WHEN loan_id IN (
                SELECT loan_id FROM valid_loan_lines WHERE landed_at < TIMESTAMP '2024-05-01'
            ) THEN 'updated'
            ELSE 'inserted' END AS action
FROM loans_silver
