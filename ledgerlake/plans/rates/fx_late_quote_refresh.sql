-- The daily rates over all quotes, compared with those over the punctual quotes.
SELECT g.*,
       CASE WHEN p.scope IS NULL THEN 'inserted'
            WHEN g.exchange_rate = p.exchange_rate
             AND g.previous_day_rate IS NOT DISTINCT FROM p.previous_day_rate
             AND g.rate_variance IS NOT DISTINCT FROM p.rate_variance THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM fx_gold AS g
LEFT JOIN (SELECT * FROM published_rates WHERE scope = 'punctual') AS p
    USING (exchange_date, source_currency, target_currency)
