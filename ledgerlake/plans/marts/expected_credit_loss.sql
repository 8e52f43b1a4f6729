-- Open balances times their lifetime chance of default times a loss of three quarters.
SELECT e.*, if(bucket = 'default', 1, p.default_probability) AS default_probability,
       outstanding * if(bucket = 'default', 1, p.default_probability) * 0.75 AS expected_loss
FROM (
    SELECT currency, coalesce(s.risk_tier, 'UNKNOWN') AS risk_tier, bucket, count(*) AS loans,
           sum(s.outstanding)::DECIMAL(28, 2) AS outstanding
    FROM daily_loan_state AS s
    WHERE as_of = DATE '2024-07-28' AND bucket <> 'paid_off'
    GROUP BY ALL
) AS e
LEFT JOIN lifetime_default_probability AS p USING (risk_tier, bucket)
