-- Each borrower with the details on their latest loan.
SELECT borrower_key, key_basis, first_name, last_name, dob, email, phone, risk_tier,
       min(origination_date) OVER (PARTITION BY borrower_key) AS first_loan_date,
       count(*) OVER (PARTITION BY borrower_key) AS loan_count
FROM loan_borrowers
QUALIFY row_number() OVER (
    PARTITION BY borrower_key ORDER BY origination_date DESC, loan_id DESC
) = 1
