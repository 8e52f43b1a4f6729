-- Rounded daily rates and changes, built once from all quotes and once from the punctual ones.
WITH scoped AS (
    SELECT 'all' AS scope, * FROM landed_quotes
    UNION ALL
    SELECT 'punctual', * FROM landed_quotes WHERE exchange_rate_timestamp::DATE >= landing_date
), first_quotes AS (
    SELECT scope, exchange_rate_timestamp::DATE AS exchange_date, source_currency, target_currency,
           first(exchange_rate ORDER BY exchange_rate_timestamp, exchange_rate) AS rate
    FROM scoped
    WHERE source_currency IS NOT NULL AND exchange_rate_timestamp IS NOT NULL
    GROUP BY ALL
), with_previous AS (
    SELECT *, lag(rate) OVER (
        PARTITION BY scope, source_currency, target_currency ORDER BY exchange_date
    ) AS earlier
    FROM first_quotes
)
-- Going through text rounds the shortest decimal form instead of the binary value.
SELECT scope, exchange_date, source_currency, target_currency,
       round(rate::VARCHAR::DECIMAL(38, 22), 4)::DOUBLE AS exchange_rate,
       round(earlier::VARCHAR::DECIMAL(38, 22), 4)::DOUBLE AS previous_day_rate,
       round((rate - earlier)::VARCHAR::DECIMAL(38, 22), 4)::DOUBLE AS rate_variance
FROM with_previous
