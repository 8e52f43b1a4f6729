-- Each line of each uploaded payment file, with its fields if it and its header are well formed.
WITH headers AS (
    SELECT upload_id, list(snake_name ORDER BY column_number) = [
        'transaction_id', 'loan_reference_id', 'amount', 'currency', 'customer_location',
        'payment_channel', 'status', 'transaction_timestamp'
    ] AS expected
    FROM snake_case_headers
    GROUP BY upload_id
), lines AS (
    SELECT upload_id, generate_subscripts(pieces, 1)::INTEGER AS line_number, unnest(pieces) AS line
    FROM (SELECT upload_id, regexp_split_to_array(content, '\r?\n') AS pieces FROM payment_uploads)
), split AS (
    SELECT upload_id, line_number,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS quoted,
           CASE WHEN expected IS NOT TRUE THEN 'bad_header'
                WHEN len(quoted) = 8 AND array_to_string(quoted, ',') = line THEN 'ok'
                ELSE 'bad_shape' END AS outcome
    FROM lines
    LEFT JOIN headers USING (upload_id)
    WHERE line_number > 1 AND line <> ''
), unquoted AS (
    SELECT *, list_transform(if(outcome = 'ok', quoted, NULL), lambda field:
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM split
)
SELECT upload_id, line_number, outcome, f[1] AS transaction_id, f[2] AS loan_reference_id,
       f[3] AS amount, f[4] AS currency, f[5] AS customer_location, f[6] AS payment_channel,
       f[7] AS status, f[8] AS transaction_timestamp
FROM unquoted
