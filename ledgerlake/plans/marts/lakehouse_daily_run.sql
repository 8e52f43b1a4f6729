-- The size of each table that the daily run builds.
SELECT 'fx_bronze' AS table_name, 'bronze' AS layer, count(*) AS row_count,
       NULL::BIGINT AS rejected_rows
FROM fx_bronze
UNION ALL SELECT 'loans_bronze', 'bronze', count(*), NULL FROM loan_records
UNION ALL SELECT 'payments_bronze', 'bronze', count(*), NULL FROM payment_records
UNION ALL SELECT 'fx_silver', 'silver', count(*), NULL FROM fx_silver
UNION ALL SELECT 'loans_silver', 'silver', count(*), (SELECT count(*) FROM loans_quarantine)
          FROM loans_silver
UNION ALL SELECT 'payments_silver', 'silver', count(*), (SELECT count(*) FROM payments_quarantine)
          FROM payments_silver
UNION ALL SELECT 'int_payments_currency_adjusted', 'gold', count(*), NULL
          FROM int_payments_currency_adjusted
UNION ALL SELECT 'dim_currency', 'gold', count(*), NULL FROM dim_currency
UNION ALL SELECT 'dim_date', 'gold', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_borrower', 'gold', count(*), NULL FROM dim_borrower
UNION ALL SELECT 'fct_new_loans', 'gold', count(*), NULL FROM fct_new_loans
UNION ALL SELECT 'fct_collections_daily', 'gold', count(*), NULL FROM fct_collections_daily
UNION ALL SELECT 'fct_settlements', 'gold', count(*), NULL FROM fct_settlements
UNION ALL SELECT 'loan_state', 'gold', count(*), NULL FROM loan_state
UNION ALL SELECT 'loan_status_history', 'gold', count(*), NULL FROM loan_status_history
