-- The chance of default within 2^20 months, by squaring each tier's matrix of monthly moves.
WITH RECURSIVE observed AS (
    SELECT coalesce(a.risk_tier, 'UNKNOWN') AS tier, a.bucket AS here, b.bucket AS there,
           count(*) AS loans
    FROM daily_loan_state AS a
    JOIN daily_loan_state AS b ON b.loan_id = a.loan_id AND b.as_of = last_day(a.as_of + 1)
    WHERE a.as_of = last_day(a.as_of) AND b.as_of <= DATE '2024-07-28'
      AND a.bucket NOT IN ('default', 'paid_off')
    GROUP BY ALL
), monthly AS (
    SELECT tier, here, there, loans / sum(loans) OVER (PARTITION BY tier, here) AS chance
    FROM observed
    UNION
    SELECT tier, 'default', 'default', 1 FROM observed
), squared AS (
    SELECT 0 AS times, * FROM monthly
    UNION ALL
    SELECT a.times + 1, a.tier, a.here, b.there, sum(a.chance * b.chance)
    FROM squared AS a
    JOIN squared AS b ON b.tier = a.tier AND b.here = a.there
    WHERE a.times < 20
    GROUP BY ALL
)
SELECT tier AS risk_tier, here AS bucket, moves, coalesce(chance, 0) AS default_probability
FROM (SELECT tier, here, sum(loans)::BIGINT AS moves FROM observed GROUP BY ALL)
LEFT JOIN (SELECT * FROM squared WHERE times = 20 AND there = 'default') USING (tier, here)
