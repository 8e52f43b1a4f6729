-- The main fields of each uploaded loan line; a mistyped number is null.
WITH lines AS (
    SELECT upload_id, generate_subscripts(pieces, 1)::INTEGER AS line_number, unnest(pieces) AS line
    FROM (SELECT upload_id, regexp_split_to_array(content, '\r?\n') AS pieces FROM loan_uploads)
), objects AS (
    SELECT upload_id, line_number, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS loan
    FROM lines
    WHERE trim(line, ' ') <> ''
)
SELECT upload_id, line_number, loan IS NULL AS corrupt, loan ->> '$.loan_id' AS loan_id,
       loan ->> '$.origination_date' AS origination_date, loan ->> '$.currency' AS currency,
       loan ->> '$.borrower_details.personal_info.first_name' AS first_name,
       loan ->> '$.borrower_details.contact.email' AS email,
       try_cast((loan -> '$.loan_terms.principal_amount')::VARCHAR AS DOUBLE) AS principal_amount,
       CASE WHEN json_type(loan, '$.loan_terms.term_months') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(loan ->> '$.loan_terms.term_months' AS INTEGER) END AS term_months,
       try_cast((loan -> '$.loan_terms.monthly_emi')::VARCHAR AS DOUBLE) AS monthly_emi,
       try_cast((loan -> '$.device_metadata.gps_coordinates.lat')::VARCHAR AS DOUBLE) AS lat
FROM objects
