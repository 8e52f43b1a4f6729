-- The references with at least a thousandth of the raw rows, counted exactly.
SELECT trimmed AS loan_reference_id, count(*) AS estimated_rows,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM (SELECT trim(loan_reference_id, ' ') AS trimmed FROM payment_records)
WHERE trimmed <> ''
GROUP BY trimmed
QUALIFY estimated_rows * 1000 >= total_rows
