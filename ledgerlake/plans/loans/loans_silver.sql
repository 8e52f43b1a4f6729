-- The latest valid delivery of each loan.
SELECT * EXCLUDE (source_file, line_number)
FROM valid_loan_lines
QUALIFY row_number() OVER (
    PARTITION BY loan_id ORDER BY landed_at DESC, source_file DESC, line_number DESC
) = 1
