-- Each line's email address before and after normalising.
SELECT source_file, line_number, c.email AS raw_email, mailbox AS email,
       mailbox IS DISTINCT FROM c.email AS changed
FROM checked_loan_lines AS c
