-- The fate of every payment that was ever pending.
SELECT transaction_id, loan_reference_id, min(landed_at) FILTER (status = 'PENDING') AS pending_at,
       min(landed_at) FILTER (status <> 'PENDING') AS resolved_at,
       CASE WHEN resolved_at <= pending_at + INTERVAL 72 HOURS THEN 'on_time'
            WHEN resolved_at IS NOT NULL THEN 'late'
            WHEN max(latest) > pending_at + INTERVAL 72 HOURS THEN 'stuck'
            ELSE 'waiting' END AS outcome
FROM (SELECT *, max(landed_at) OVER () AS latest FROM valid_payment_lines)
GROUP BY transaction_id, loan_reference_id
HAVING pending_at IS NOT NULL
