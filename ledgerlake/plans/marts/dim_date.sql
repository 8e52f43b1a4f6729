-- Every date from the first to the last origination, instalment or payment.
WITH used AS (
    SELECT origination_date AS d FROM loans_silver
    UNION ALL SELECT due_date FROM repayment_schedule
    UNION ALL SELECT payment_date FROM payments_silver
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS calendar_date,
       year(d)::INTEGER AS calendar_year, quarter(d)::INTEGER AS calendar_quarter,
       month(d)::INTEGER AS calendar_month, day(d)::INTEGER AS day_of_month,
       isodow(d)::INTEGER AS iso_weekday, isodow(d) > 5 AS is_weekend,
       day(d + 1) = 1 AS is_month_end
FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM used)
