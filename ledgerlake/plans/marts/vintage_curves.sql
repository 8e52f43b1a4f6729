-- Each cohort's loans that have ever defaulted, or are paid off, at each month end.
SELECT date_trunc('month', origination_date)::DATE AS cohort_month,
       date_diff('month', origination_date, as_of)::INTEGER AS months_on_book,
       count(*) AS cohort_loans, count(*) FILTER (has_defaulted) AS ever_defaulted,
       count(*) FILTER (loan_status = 'Paid Off') AS paid_off,
       ever_defaulted / cohort_loans AS default_rate
FROM (
    SELECT *, bool_or(loan_status = 'Default') OVER (PARTITION BY loan_id ORDER BY as_of)
        AS has_defaulted
    FROM daily_loan_state
)
WHERE as_of = last_day(as_of) AND as_of <= DATE '2024-07-28'
GROUP BY cohort_month, months_on_book
