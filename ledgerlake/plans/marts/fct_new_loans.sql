-- Each loan with its keys and its principal in US dollars at origination.
SELECT loan_id, borrower_key, strftime(origination_date, '%Y%m%d')::INTEGER AS date_key, l.currency,
       product_type, principal_amount, apr_pct, term_months, monthly_emi,
       (monthly_emi * term_months)::DECIMAL(18, 2) AS total_due, internal_credit_score, risk_tier,
       disbursement_method, if(l.currency = 'USD', 1, c.rate) AS rate,
       principal_amount / if(l.currency = 'USD', 1, c.rate) AS principal_usd
FROM loan_borrowers AS l
LEFT JOIN fx_rate_calendar AS c ON c.currency = l.currency AND c.calendar_date = l.origination_date
