-- Open balances at the rates of origination and of the reporting date, loan by loan.
WITH valued AS (
    SELECT s.currency, s.outstanding AS balance,
           s.outstanding / if(s.currency = 'USD', 1, booked.rate) AS then_usd,
           s.outstanding / if(s.currency = 'USD', 1, today.rate) AS now_usd,
           now_usd - then_usd AS gain
    FROM daily_loan_state AS s
    LEFT JOIN fx_rate_calendar AS booked
        ON booked.currency = s.currency AND booked.calendar_date = s.origination_date
    LEFT JOIN fx_rate_calendar AS today
        ON today.currency = s.currency AND today.calendar_date = s.as_of
    WHERE s.as_of = DATE '2024-07-28' AND s.outstanding > 0
)
SELECT currency, count(*) AS open_loans, count(gain) AS priced_loans,
       (sum(balance) FILTER (gain IS NOT NULL))::DECIMAL(28, 2) AS outstanding,
       sum(then_usd) FILTER (gain IS NOT NULL) AS booked_usd,
       sum(now_usd) FILTER (gain IS NOT NULL) AS current_usd, sum(gain) AS fx_gain_usd
FROM valued
GROUP BY currency
