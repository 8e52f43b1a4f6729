-- The core system's balances against the derived ones on every closed date.
SELECT balance_date, loan_id, (principal_balance + charges_balance)::DECIMAL(28, 2) AS core_balance,
       outstanding::DECIMAL(28, 2) AS derived_balance,
       (core_balance - derived_balance)::DECIMAL(28, 2) AS difference,
       CASE WHEN exported_at IS NULL THEN 'missing_in_core'
            WHEN outstanding IS NULL THEN 'missing_in_ledger'
            WHEN core_balance IS NULL THEN 'no_core_balance'
            WHEN abs(difference) <= 0.01 THEN 'matched'
            ELSE 'drifted' END AS outcome
FROM core_snapshots
FULL JOIN (
    SELECT as_of AS balance_date, loan_id, outstanding
    FROM daily_loan_state
    WHERE as_of IN (SELECT balance_date FROM trial_balances)
) USING (balance_date, loan_id)
