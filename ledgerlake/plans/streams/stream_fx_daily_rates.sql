-- Each pair's first, last, lowest and highest rate of the day.
SELECT exchange_rate_timestamp::DATE AS exchange_date, source_currency, target_currency,
       first(exchange_rate ORDER BY exchange_rate_timestamp, exchange_rate) AS open_rate,
       first(exchange_rate ORDER BY exchange_rate_timestamp DESC, exchange_rate) AS close_rate,
       min(exchange_rate) AS low_rate, max(exchange_rate) AS high_rate, count(*) AS quotes
FROM fx_silver
WHERE source_currency IS NOT NULL AND exchange_rate_timestamp IS NOT NULL
GROUP BY ALL
