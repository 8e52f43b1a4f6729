-- The loan lines that fail a test.
SELECT source_file, line_number, landed_at, loan_id, origination_date, reason,
       coalesce(trim(loan_id, ' ') IN (SELECT loan_id FROM loans_silver), false)
           AS has_valid_version
FROM checked_loan_lines
WHERE reason IS NOT NULL
