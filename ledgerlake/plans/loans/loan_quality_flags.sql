-- The kinds of untidiness on each line.
SELECT source_file, line_number, loan_id,
       coalesce(contains(origination_date, '/'), false) AS slash_date,
       coalesce(trim(psn, ' '), '') = '' AS missing_psn,
       coalesce(email LIKE '%+%@%', false) AS tagged_email,
       liveness_check_status IS NOT DISTINCT FROM 'MANUAL_REVIEW' AS manual_review,
       lat IS NULL OR lon IS NULL AS missing_gps,
       slash_date::INTEGER + missing_psn::INTEGER + tagged_email::INTEGER
           + manual_review::INTEGER + missing_gps::INTEGER AS flag_count
FROM checked_loan_lines
