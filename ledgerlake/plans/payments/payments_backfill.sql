-- The records of each file's last version, and whether their landing date had a re-upload.
WITH last_versions AS (
    SELECT landing_date, file_name, upload_id,
           count(*) OVER same_day > count(DISTINCT file_name) OVER same_day AS reloaded
    FROM payment_uploads
    WINDOW same_day AS (PARTITION BY landing_date)
    QUALIFY row_number() OVER (
        PARTITION BY landing_date, file_name ORDER BY uploaded_at DESC, upload_id DESC
    ) = 1
)
SELECT landing_date, file_name, line_number, upload_id, transaction_id, loan_reference_id, amount,
       status, reloaded
FROM last_versions
JOIN read_payment_files USING (upload_id)
WHERE outcome = 'ok'
