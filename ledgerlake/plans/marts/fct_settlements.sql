-- Payments by status for each day, channel and currency.
SELECT payment_date, payment_channel, currency,
       count(*) FILTER (status = 'SETTLED') AS settled_count,
       count(*) FILTER (status = 'FAILED') AS failed_count,
       count(*) FILTER (status = 'PENDING') AS pending_count,
       sum(if(status = 'SETTLED', amount, 0))::DECIMAL(28, 2) AS settled_amount,
       sum(if(status = 'FAILED', amount, 0))::DECIMAL(28, 2) AS failed_amount,
       sum(if(status = 'PENDING', amount, 0))::DECIMAL(28, 2) AS pending_amount,
       settled_amount / min(rate) AS settled_usd, settled_count / count(*) AS settled_share
FROM int_payments_currency_adjusted
GROUP BY payment_date, payment_channel, currency
