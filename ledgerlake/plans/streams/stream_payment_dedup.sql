-- Each distinct report, as raw text.
SELECT DISTINCT * EXCLUDE (source_file, line_number, landed_at) FROM payment_records
