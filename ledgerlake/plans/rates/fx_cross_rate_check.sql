-- Daily rates against other bases, and those implied by the two US dollar rates.
SELECT q.*,
       if(target_currency = 'USD', 1, t.rate) / s.rate AS implied_rate,
       quoted_rate / implied_rate - 1 AS gap, abs(gap) <= 0.01 AS consistent
FROM (
    SELECT exchange_rate_timestamp::DATE AS exchange_date, source_currency, target_currency,
           first(exchange_rate ORDER BY exchange_rate_timestamp, exchange_rate) AS quoted_rate
    FROM fx_silver
    WHERE source_currency <> 'USD' AND exchange_rate_timestamp IS NOT NULL AND exchange_rate > 0
    GROUP BY ALL
) AS q
LEFT JOIN fx_rate_calendar AS s ON s.currency = source_currency AND s.calendar_date = exchange_date
LEFT JOIN fx_rate_calendar AS t ON t.currency = target_currency AND t.calendar_date = exchange_date
