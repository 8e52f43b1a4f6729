-- The spread of daily log returns over the trailing 30 calendar days.
SELECT currency, rate_date, log_return, count(log_return) OVER recent AS observations,
       stddev_samp(log_return) OVER recent AS volatility, avg(rate) OVER recent AS mean_rate
FROM (
    SELECT *, ln(rate / lag(rate) OVER (PARTITION BY currency ORDER BY rate_date)) AS log_return
    FROM usd_daily_rates
)
WINDOW recent AS (
    PARTITION BY currency ORDER BY rate_date
    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
)
