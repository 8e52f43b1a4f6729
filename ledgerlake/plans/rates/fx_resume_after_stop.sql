-- Table sizes after loading the fetches before 2024, then nothing, then the rest.
WITH sizes AS (
    SELECT 'bronze' AS layer, count(*) FILTER (landing_date < DATE '2024-01-01') AS early,
           count(*) AS whole
    FROM fx_bronze
    UNION ALL
    SELECT 'silver', count(*) FILTER (landing_date < DATE '2024-01-01'), count(*)
    FROM landed_quotes
)
SELECT 1 AS run_number, layer, early AS rows_added, early AS rows_total FROM sizes
UNION ALL SELECT 2, layer, 0, early FROM sizes
UNION ALL SELECT 3, layer, whole - early, whole FROM sizes
