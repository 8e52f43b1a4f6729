-- The loan book by currency and past-due bucket.
SELECT b.*, outstanding / nullif(sum(outstanding) OVER (PARTITION BY b.currency), 0)
           AS outstanding_share,
       outstanding / if(b.currency = 'USD', 1, c.rate) AS outstanding_usd
FROM (
    SELECT currency, bucket, count(*) AS loans, sum(outstanding)::DECIMAL(28, 2) AS outstanding
    FROM daily_loan_state
    WHERE as_of = DATE '2024-07-28'
    GROUP BY currency, bucket
) AS b
LEFT JOIN fx_rate_calendar AS c ON c.currency = b.currency AND c.calendar_date = DATE '2024-07-28'
