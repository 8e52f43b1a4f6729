-- Every valid delivery of a loan, cleaned.
SELECT trim(loan_id, ' ') AS loan_id, originated_on AS origination_date,
       coalesce(upper(nullif(trim(currency, ' '), '')), 'PHP') AS currency,
       coalesce(nullif(trim(customer_location, ' '), ''), 'Philippines') AS customer_location,
       status, first_name, last_name, nullif(trim(psn, ' '), '') AS psn, born_on AS dob,
       mailbox AS email, phone, product_type, principal::DECIMAL(18, 2) AS principal_amount,
       CASE WHEN apr BETWEEN 0 AND 999.99 THEN apr END::DECIMAL(5, 2) AS apr_pct, term_months,
       instalment::DECIMAL(18, 2) AS monthly_emi, internal_credit_score, risk_tier,
       decision_latency_ms, liveness_check_status, device_os, app_version, ip_address, lat, lon,
       disbursement_method, destination_bank, landed_at, source_file, line_number
FROM checked_loan_lines
WHERE reason IS NULL
