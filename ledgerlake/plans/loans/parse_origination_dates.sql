-- How each line writes its origination date.
SELECT source_file, line_number, origination_date AS raw_date,
       CASE WHEN coalesce(trim(origination_date, ' '), '') = '' THEN 'missing'
            WHEN originated_on IS NULL THEN 'invalid'
            WHEN contains(origination_date, '-') THEN 'iso'
            ELSE 'slash' END AS date_style,
       originated_on AS parsed_date, coalesce(originated_on, DATE '2024-07-28') AS billing_date
FROM checked_loan_lines
