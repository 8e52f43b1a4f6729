-- Each loan's billing pool on the reporting date.
SELECT loan_id, monthly_emi, currency, customer_location, day(origination_date)::INTEGER AS due_day,
       abs(due_day - day(DATE '2024-07-28'))::INTEGER AS day_gap,
       (DATE '2024-07-28' - origination_date)::INTEGER AS age_days,
       if(day_gap NOT BETWEEN 4 AND 26 AND age_days > 25, 'due', 'off_cycle') AS pool
FROM loans_silver
