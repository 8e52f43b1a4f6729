-- New lending by market, currency and month, with subtotals.
SELECT CASE grouping(m, c, o) WHEN 0 THEN 'month' WHEN 1 THEN 'currency' WHEN 3 THEN 'market'
            ELSE 'total' END AS rollup_level,
       coalesce(m, 'ALL') AS market, coalesce(c, 'ALL') AS currency,
       coalesce(o, 'ALL') AS origination_month, count(*) AS loans,
       count(DISTINCT borrower_key) AS borrowers, sum(usd) AS principal_usd,
       count(*) - count(usd) AS unconverted_loans,
       count(*) / (SELECT count(*) FROM loans_silver) AS loan_share
FROM (
    SELECT coalesce(market, 'Unmapped') AS m, currency AS c, borrower_key, principal_usd AS usd,
           strftime(strptime(date_key::VARCHAR, '%Y%m%d'), '%Y-%m') AS o
    FROM fct_new_loans
    LEFT JOIN currency_lookup USING (currency)
)
GROUP BY ROLLUP (m, c, o)
HAVING count(*) > 0
