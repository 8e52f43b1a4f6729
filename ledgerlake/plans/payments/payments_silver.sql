-- The winning report of each payment.
SELECT * EXCLUDE (source_file, line_number, precedence)
FROM valid_payment_lines
WHERE precedence = 1
