-- The billing fields of the JSON extract whose name sorts last.
SELECT source_file, line_number, loan_id, monthly_emi,
       day(coalesce(originated_on, DATE '2024-07-28'))::INTEGER AS due_day,
       coalesce(currency, 'PHP') AS currency,
       coalesce(customer_location, 'Philippines') AS customer_location
FROM checked_loan_lines
WHERE source_file = (
    SELECT max(source_file) FROM loan_records WHERE ends_with(source_file, '.json')
)
