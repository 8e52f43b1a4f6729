-- Files, repeats and delays per feed for every date of its history.
WITH delivered AS (
    SELECT 'loans' AS feed, c.landed_at::DATE AS landing_date, source_file, line_number,
           c.landed_at::DATE - originated_on AS delay
    FROM loan_records
    JOIN checked_loan_lines AS c USING (source_file, line_number)
    UNION ALL
    SELECT 'payments', landing_date, source_file, line_number, landing_date - paid_on
    FROM payment_records
    JOIN (
        SELECT *, if(failures[-1].field = 'transaction_timestamp', NULL, paid_at::DATE) AS paid_on
        FROM checked_payment_lines
    ) USING (source_file, line_number)
), days AS (
    SELECT feed, unnest(generate_series(min(landing_date), max(landing_date), INTERVAL 1 DAY))::DATE
        AS landing_date
    FROM delivered
    GROUP BY feed
)
SELECT feed, landing_date, count(DISTINCT source_file) AS files,
       count(source_file) AS delivered_rows,
       count(DISTINCT line_number || ':' || source_file) AS distinct_lines,
       count(DISTINCT line_number || ':' || source_file) FILTER (delay > 1) AS late_lines,
       max(delay)::INTEGER AS max_delay_days
FROM days
LEFT JOIN delivered USING (feed, landing_date)
GROUP BY feed, landing_date
