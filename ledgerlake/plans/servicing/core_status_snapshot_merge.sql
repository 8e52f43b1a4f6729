-- The runs of equal core status over all snapshots at once.
SELECT loan_id, core_status, balance_date AS valid_from,
       lead(balance_date) OVER (PARTITION BY loan_id ORDER BY balance_date) AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM core_snapshots
    WINDOW dates AS (PARTITION BY loan_id ORDER BY balance_date)
    QUALIFY row_number() OVER dates = 1 OR core_status IS DISTINCT FROM lag(core_status) OVER dates
)
