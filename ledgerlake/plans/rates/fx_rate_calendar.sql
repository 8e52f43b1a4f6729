-- For each date, the latest daily rate that is at most seven days old.
SELECT currency, rate_date + age::INTEGER AS calendar_date, rate, rate_date
FROM (SELECT *, unnest(range(8)) AS age FROM usd_daily_rates)
QUALIFY row_number() OVER (PARTITION BY currency, calendar_date ORDER BY age) = 1
