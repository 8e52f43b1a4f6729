-- Every loan's standing on every date, from its origination to the last date that a report needs.
WITH horizon AS (
    SELECT greatest(DATE '2024-07-28', max(origination_date),
                    (SELECT max(balance_date) FROM trial_balances)) AS last_day
    FROM loans_silver
), days AS (
    SELECT loan_id, currency, origination_date, monthly_emi, risk_tier,
           (monthly_emi * term_months)::DECIMAL(18, 2) AS total_due,
           unnest(generate_series(origination_date, (SELECT last_day FROM horizon), INTERVAL 1 DAY))
               ::DATE AS as_of
    FROM loans_silver
), totals AS (
    SELECT loan_id, payment_date,
           sum(sum(amount)) OVER (PARTITION BY loan_id ORDER BY payment_date) AS total
    FROM loan_credits
    GROUP BY loan_id, payment_date
), credited AS (
    SELECT d.*, coalesce(t.total, 0)::DECIMAL(28, 2) AS paid
    FROM days AS d
    ASOF LEFT JOIN totals AS t ON t.loan_id = d.loan_id AND t.payment_date <= d.as_of
), dated AS (
    SELECT *, CASE WHEN paid < total_due THEN (origination_date + to_months(
        ((paid * 100)::HUGEINT // (monthly_emi * 100)::HUGEINT + 1)::INTEGER
    ))::DATE END AS next_due_date
    FROM credited
)
SELECT *, greatest(total_due - paid, 0)::DECIMAL(18, 2) AS outstanding,
       greatest(as_of - next_due_date, 0)::INTEGER AS days_past_due,
       CASE WHEN paid >= total_due THEN 'Paid Off'
            WHEN days_past_due >= 90 THEN 'Default'
            ELSE 'Active' END AS loan_status,
       CASE WHEN paid >= total_due THEN 'paid_off'
            WHEN days_past_due >= 90 THEN 'default'
            WHEN days_past_due >= 60 THEN 'dpd_60_89'
            WHEN days_past_due >= 30 THEN 'dpd_30_59'
            WHEN days_past_due >= 1 THEN 'dpd_1_29'
            ELSE 'current' END AS bucket
FROM dated
