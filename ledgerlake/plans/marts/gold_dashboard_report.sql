-- The three facts summed per month and market.
WITH facts AS (
    SELECT strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day, currency, loan_id, principal_usd,
           principal_usd IS NULL AS is_unconverted
    FROM fct_new_loans
    UNION ALL BY NAME
    SELECT collection_date AS day, currency, instalments_due, collected_usd,
           collected_usd IS NULL AS is_unconverted
    FROM fct_collections_daily
    UNION ALL BY NAME
    SELECT payment_date AS day, currency, settled_count,
           settled_count + failed_count + pending_count AS attempts
    FROM fct_settlements
)
SELECT date_trunc('month', day)::DATE AS report_month, coalesce(market, 'Unmapped') AS market,
       count(loan_id) AS new_loans, coalesce(sum(principal_usd), 0) AS principal_usd,
       coalesce(sum(instalments_due), 0)::BIGINT AS instalments_due,
       coalesce(sum(collected_usd), 0) AS collected_usd,
       coalesce(sum(attempts), 0)::BIGINT AS payments,
       sum(settled_count) / sum(attempts) AS settled_share,
       count(*) FILTER (is_unconverted) AS unconverted_rows
FROM facts
LEFT JOIN dim_currency USING (currency)
WHERE day <= DATE '2024-07-28'
GROUP BY ALL
