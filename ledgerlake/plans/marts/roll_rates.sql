-- The moves between buckets from each month end to the next.
SELECT b.as_of AS month_end, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS loans,
       count(*) / sum(count(*)) OVER (PARTITION BY b.as_of, a.bucket) AS roll_rate
FROM daily_loan_state AS a
JOIN daily_loan_state AS b ON b.loan_id = a.loan_id AND b.as_of = last_day(a.as_of + 1)
WHERE a.as_of = last_day(a.as_of) AND b.as_of <= DATE '2024-07-28'
GROUP BY b.as_of, a.bucket, b.bucket
