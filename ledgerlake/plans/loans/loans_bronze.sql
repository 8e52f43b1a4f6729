-- Every loan record with its leaf fields as columns, without the load time.
SELECT loan_id, origination_date, currency, customer_location, status,
       unnest(borrower_details, recursive := true), unnest(loan_terms), unnest(risk_profile),
       unnest(device_metadata, recursive := true), unnest(funding_status),
       device_metadata.gps_coordinates IS NOT NULL AS has_gps,
       source_file, line_number, make_timestamp(epoch_us(landed_at)) AS landed_at
FROM loan_records
