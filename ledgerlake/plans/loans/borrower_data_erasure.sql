-- The personal values that each stored row loses and keeps with the cut-off date 2024-04-30.
WITH expired AS (
    SELECT b.loan_id, borrower_key
    FROM loan_borrowers AS b
    LEFT JOIN daily_loan_state AS s ON s.loan_id = b.loan_id AND s.as_of = DATE '2024-04-30'
    QUALIFY bool_and(loan_status IS NOT DISTINCT FROM 'Paid Off') OVER (PARTITION BY borrower_key)
), stored AS (
    SELECT 'loans_bronze' AS table_name, source_file || ':' || line_number AS row_id, loan_id,
           [first_name, last_name, psn, dob, email, phone, ip_address, lat || '', lon || '']
               AS personal
    FROM loans_bronze
    UNION ALL
    SELECT 'loans_quarantine', source_file || ':' || line_number, loan_id,
           [first_name, last_name, psn, dob, email, phone, ip_address, lat || '', lon || '']
    FROM checked_loan_lines
    WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'loans_silver', loan_id, loan_id,
           [first_name, last_name, psn, dob || '', email, phone, ip_address, lat || '', lon || '']
    FROM loans_silver
    UNION ALL
    SELECT 'dim_borrower', borrower_key, NULL, [first_name, last_name, dob || '', email, phone]
    FROM dim_borrower
), judged AS (
    SELECT *, trim(loan_id, ' ') IN (SELECT loan_id FROM expired)
              OR row_id IN (SELECT borrower_key FROM expired) AS is_erased
    FROM stored
)
SELECT table_name, row_id, if(is_erased, list_count(personal), 0)::INTEGER AS erased_values,
       (list_count(personal) - erased_values)::INTEGER AS remaining_values
FROM judged
