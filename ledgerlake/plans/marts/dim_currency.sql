-- The listed and the quoted currencies.
SELECT currency, market IS NOT NULL AS in_lookup, customer_location, market, first_quote_date,
       last_quote_date, coalesce(days, 0) AS quoted_days, latest_rate
FROM currency_lookup
FULL JOIN (
    SELECT target_currency AS currency, min(exchange_rate_timestamp)::DATE AS first_quote_date,
           max(exchange_rate_timestamp)::DATE AS last_quote_date,
           count(DISTINCT exchange_rate_timestamp::DATE) AS days,
           first(exchange_rate ORDER BY exchange_rate_timestamp DESC, exchange_rate) AS latest_rate
    FROM fx_silver
    WHERE source_currency = 'USD' AND exchange_rate_timestamp IS NOT NULL AND exchange_rate > 0
    GROUP BY target_currency
) USING (currency)
