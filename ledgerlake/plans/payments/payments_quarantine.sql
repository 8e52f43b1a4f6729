-- The payment lines that fail a test.
SELECT source_file, line_number, landed_at, failures[1].field AS reason,
       failures[1].raw AS raw_value, len(failures)::INTEGER AS failed_fields
FROM checked_payment_lines
WHERE len(failures) > 0
