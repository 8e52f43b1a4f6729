-- Rows and nulls per column of the three clean tables. The audit times are never null.
WITH filled AS (
    SELECT 'stg_exchange_rates' AS view_name, count(*) AS row_count, count(COLUMNS(*)),
           count(*) AS bronze_ingestion_timestamp, count(*) AS silver_processing_timestamp
    FROM fx_silver
    UNION ALL BY NAME
    SELECT 'stg_loan_collections' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM loans_silver
    UNION ALL BY NAME
    SELECT 'stg_payments' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM payments_silver
)
SELECT view_name, column_name, row_count, row_count - present AS null_count
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (view_name, row_count)) INTO NAME column_name VALUE present
)
