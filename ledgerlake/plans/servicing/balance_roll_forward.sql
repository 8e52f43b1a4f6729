-- Each loan's change in balance over each month, summed per currency.
SELECT s.currency, s.as_of AS month_end,
       sum(coalesce(earlier.outstanding, 0))::DECIMAL(28, 2) AS opening,
       sum(if(earlier.loan_id IS NULL, s.total_due, 0))::DECIMAL(28, 2) AS originated,
       sum(coalesce(earlier.outstanding, s.total_due) - s.outstanding)::DECIMAL(28, 2) AS repaid,
       sum(s.outstanding)::DECIMAL(28, 2) AS closing
FROM daily_loan_state AS s
LEFT JOIN daily_loan_state AS earlier
    ON earlier.loan_id = s.loan_id AND earlier.as_of = s.as_of - day(s.as_of)::INTEGER
WHERE s.as_of = last_day(s.as_of) AND s.as_of <= DATE '2024-07-28'
GROUP BY s.currency, s.as_of
