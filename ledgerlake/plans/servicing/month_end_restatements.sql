-- Every month end worked out twice: from the rows landed by the next day, and from all rows.
WITH views AS (
    SELECT last_day(month) AS month_end, is_final,
           if(is_final, DATE '9999-12-31', month_end + 1) AS seen_by
    FROM (
        SELECT unnest(generate_series(date_trunc('month', min(origination_date)),
                                      DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month
        FROM valid_loan_lines
    ), (VALUES (false), (true)) AS sides(is_final)
), known_loans AS (
    SELECT *
    FROM views JOIN valid_loan_lines ON landed_at::DATE <= seen_by
    QUALIFY row_number() OVER (
        PARTITION BY month_end, is_final, loan_id
        ORDER BY landed_at DESC, source_file DESC, line_number DESC
    ) = 1
), known_payments AS (
    SELECT *
    FROM views JOIN valid_payment_lines ON landed_at::DATE <= seen_by
    QUALIFY row_number() OVER (
        PARTITION BY month_end, is_final, transaction_id, loan_reference_id ORDER BY precedence
    ) = 1
), received AS (
    SELECT month_end, is_final, loan_reference_id AS loan_id, currency, sum(amount) AS total
    FROM known_payments
    WHERE status = 'SETTLED' AND payment_date <= month_end
    GROUP BY ALL
), states AS (
    SELECT month_end, is_final, loan_id, currency, coalesce(total, 0) AS paid,
           greatest(monthly_emi * term_months - paid, 0)::DECIMAL(18, 2) AS outstanding,
           CASE WHEN outstanding = 0 THEN 'Paid Off'
                WHEN month_end - (origination_date + to_months(
                    ((paid * 100)::HUGEINT // (monthly_emi * 100)::HUGEINT + 1)::INTEGER
                ))::DATE >= 90 THEN 'Default'
                ELSE 'Active' END AS standing
    FROM known_loans
    LEFT JOIN received USING (month_end, is_final, loan_id, currency)
    WHERE origination_date <= month_end
)
SELECT month_end, loan_id, a.currency AS reported_currency, a.outstanding AS reported_outstanding,
       a.standing AS reported_status, b.currency AS restated_currency,
       b.outstanding AS restated_outstanding, b.standing AS restated_status,
       CASE WHEN a.standing IS NULL THEN 'added'
            WHEN b.standing IS NULL THEN 'removed'
            WHEN a.standing <> b.standing THEN 'status'
            ELSE 'balance' END AS change_type
FROM (SELECT * FROM states WHERE NOT is_final) AS a
FULL JOIN (SELECT * FROM states WHERE is_final) AS b USING (month_end, loan_id)
WHERE (a.currency, a.outstanding, a.standing) IS DISTINCT FROM (b.currency, b.outstanding, b.standing)
