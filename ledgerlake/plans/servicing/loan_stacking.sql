-- Each loan against all of its borrower's earlier loans as they stood on its origination date.
SELECT fresh.loan_id, fresh.borrower_key, fresh.origination_date, count(*) AS open_loans,
       count(*) FILTER (s.loan_status = 'Default') AS defaulted_loans,
       min(fresh.origination_date - earlier.origination_date)::INTEGER AS days_since_previous
FROM loan_borrowers AS fresh
JOIN loan_borrowers AS earlier
    ON earlier.borrower_key = fresh.borrower_key
    AND earlier.origination_date < fresh.origination_date
JOIN daily_loan_state AS s ON s.loan_id = earlier.loan_id AND s.as_of = fresh.origination_date
WHERE s.loan_status <> 'Paid Off'
GROUP BY ALL
