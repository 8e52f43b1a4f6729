-- The latest export of each loan's balance on each date.
SELECT *
FROM trial_balances
QUALIFY row_number() OVER (PARTITION BY loan_id, balance_date ORDER BY exported_at DESC) = 1
