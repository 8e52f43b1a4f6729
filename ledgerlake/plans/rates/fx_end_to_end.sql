-- The daily rates of the default environment, with the number of quotes behind each.
SELECT 'dev_finance' AS environment, g.*, d.quotes
FROM fx_gold AS g
JOIN stream_fx_daily_rates AS d USING (exchange_date, source_currency, target_currency)
