-- The supplied instalment against the flat-rate formula, worked in whole cents.
SELECT loan_id, monthly_emi, (cents::DECIMAL(18, 0) * 0.01)::DECIMAL(18, 2) AS expected_emi,
       (monthly_emi - expected_emi)::DECIMAL(18, 2) AS difference,
       CASE WHEN apr_pct IS NULL THEN 'unknown'
            WHEN abs(difference) <= 0.01 THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM (
    SELECT *, (2 * (principal_amount * 100)::HUGEINT * (10000 + (apr_pct * 100)::HUGEINT)
               + 10000 * term_months) // (20000 * term_months) AS cents
    FROM loans_silver
)
