-- The history of core statuses from all reports, against that from the reports before 2 July 2024.
WITH reports AS (
    SELECT loan_id, balance_date, core_status, exported_at, NULL AS snapshot_id FROM trial_balances
    UNION ALL
    SELECT loan_id, balance_date, core_status, exported_at, snapshot_id FROM late_snapshots
), winning AS (
    SELECT *
    FROM reports, (VALUES (false), (true)) AS passes(is_corrected)
    WHERE is_corrected OR epoch_us(exported_at) < epoch_us(TIMESTAMP '2024-07-02')
    QUALIFY row_number() OVER (
        PARTITION BY is_corrected, loan_id, balance_date
        ORDER BY exported_at DESC, snapshot_id DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT *
    FROM winning
    WINDOW dates AS (PARTITION BY is_corrected, loan_id ORDER BY balance_date)
    QUALIFY row_number() OVER dates = 1 OR core_status IS DISTINCT FROM lag(core_status) OVER dates
), runs AS (
    SELECT is_corrected, loan_id, core_status, balance_date AS valid_from,
           lead(balance_date) OVER (PARTITION BY is_corrected, loan_id ORDER BY balance_date)
               AS valid_to
    FROM starts
)
SELECT loan_id, if(b.is_corrected, b.core_status, a.core_status) AS core_status, valid_from,
       if(b.is_corrected, b.valid_to, a.valid_to) AS valid_to,
       b.is_corrected IS NOT NULL AND b.valid_to IS NULL AS is_current,
       CASE WHEN a.is_corrected IS NULL THEN 'inserted'
            WHEN b.is_corrected IS NULL THEN 'deleted'
            WHEN a.core_status IS DISTINCT FROM b.core_status
              OR a.valid_to IS DISTINCT FROM b.valid_to THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM (SELECT * FROM runs WHERE NOT is_corrected) AS a
FULL JOIN (SELECT * FROM runs WHERE is_corrected) AS b USING (loan_id, valid_from)
