-- The billing rule applied to every loan on every date of its life.
SELECT billing_date,
       count(*) FILTER (abs(day(billing_date) - day(origination_date)) NOT BETWEEN 4 AND 26
                        AND billing_date - origination_date > 25) AS due_count,
       count(*) - due_count AS off_cycle_count
FROM (
    SELECT origination_date,
           unnest(generate_series(origination_date, DATE '2024-07-28', INTERVAL 1 DAY))::DATE
               AS billing_date
    FROM loans_silver
)
GROUP BY billing_date
