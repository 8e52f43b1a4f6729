-- The settlement totals over all deliveries, compared with those before July 2024.
WITH earlier AS (
    SELECT payment_date, payment_channel, currency, [
        count(*) FILTER (status = 'SETTLED'), count(*) FILTER (status = 'FAILED'),
        count(*) FILTER (status = 'PENDING'), sum(if(status = 'SETTLED', amount, 0)),
        sum(if(status = 'FAILED', amount, 0)), sum(if(status = 'PENDING', amount, 0))
    ] AS figures
    FROM payments_before_july
    GROUP BY payment_date, payment_channel, currency
)
SELECT s.* EXCLUDE (settled_usd, settled_share),
       CASE WHEN figures IS NULL THEN 'inserted'
            WHEN figures = [settled_count, failed_count, pending_count,
                            settled_amount, failed_amount, pending_amount] THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM fct_settlements AS s
LEFT JOIN earlier USING (payment_date, payment_channel, currency)
