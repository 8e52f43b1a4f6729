-- The standard rules with their violations.
WITH loans AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (psn IS NULL) AS loan_psn_not_null,
           count(*) FILTER (email IS NULL) AS loan_email_not_null,
           count(*) FILTER (risk_tier NOT IN ('A+', 'A', 'B', 'C', 'Subprime'))
               AS loan_tier_accepted,
           count(*) FILTER (term_months NOT IN (3, 6, 12, 24, 36)) AS loan_term_accepted,
           count(*) FILTER (internal_credit_score NOT BETWEEN 450 AND 850) AS loan_score_range,
           count(*) FILTER (principal_amount NOT BETWEEN 500 AND 25000) AS loan_principal_range,
           count(*) FILTER (apr_pct NOT BETWEEN 5.99 AND 35.99) AS loan_apr_range,
           count(*) FILTER (currency NOT IN (SELECT currency FROM currency_lookup))
               AS loan_currency_known
    FROM loans_silver
), payments AS (
    SELECT count(*) AS checked_rows, count(*) FILTER (uses > 1) AS payment_id_unique,
           count(*) FILTER (loan_reference_id NOT IN (SELECT loan_id FROM loans_silver))
               AS payment_loan_known
    FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS uses FROM payments_silver)
), quotes AS (
    SELECT count(*) AS checked_rows, count(*) FILTER (exchange_rate <= 0) AS fx_rate_positive,
           count(*) FILTER (exchange_rate_timestamp IS NULL) AS fx_time_not_null
    FROM fx_silver
), wide AS (
    SELECT * FROM loans
    UNION ALL BY NAME SELECT * FROM payments
    UNION ALL BY NAME SELECT * FROM quotes
)
SELECT rule_name, checked_rows, violations, violations = 0 AS passed
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE violations)
