-- The runs of equal status in each loan's day-by-day standing.
SELECT loan_id, (row_number() OVER runs)::INTEGER AS version, loan_status, as_of AS valid_from,
       lead(as_of) OVER runs AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT loan_id, loan_status, as_of
    FROM daily_loan_state
    WHERE as_of <= DATE '2024-07-28'
    QUALIFY loan_status IS DISTINCT FROM lag(loan_status) OVER (PARTITION BY loan_id ORDER BY as_of)
)
WINDOW runs AS (PARTITION BY loan_id ORDER BY as_of)
