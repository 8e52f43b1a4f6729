-- Each currency's first positive US dollar quote of the day.
SELECT target_currency AS currency, exchange_rate_timestamp::DATE AS rate_date,
       first(exchange_rate ORDER BY exchange_rate_timestamp, exchange_rate) AS rate
FROM fx_silver
WHERE source_currency = 'USD' AND target_currency <> 'USD'
  AND exchange_rate_timestamp IS NOT NULL AND exchange_rate > 0
GROUP BY ALL
