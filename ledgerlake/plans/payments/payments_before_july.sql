-- The winning report of each payment among those that landed before July 2024.
SELECT *
FROM valid_payment_lines
WHERE landed_at < TIMESTAMP '2024-07-01'
QUALIFY precedence = min(precedence) OVER (PARTITION BY transaction_id, loan_reference_id)
