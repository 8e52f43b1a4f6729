-- The column names of each uploaded payment file, standardised.
WITH headers AS (
    SELECT upload_id,
           string_split(nullif(regexp_split_to_array(content, '\r?\n')[1], ''), ',') AS names
    FROM payment_uploads
), pieces AS (
    SELECT upload_id, generate_subscripts(names, 1)::INTEGER AS column_number,
           unnest(names) AS raw_name
    FROM headers
), renamed AS (
    SELECT *, raw_name
        .regexp_replace('([a-z0-9])([A-Z])', '\1_\2', 'g')
        .regexp_replace('([A-Z])([A-Z][a-z])', '\1_\2', 'g')
        .regexp_replace('[^A-Za-z0-9]+', '_', 'g')
        .trim('_')
        .lower() AS snake_name
    FROM pieces
)
SELECT *, count(*) OVER (PARTITION BY upload_id, snake_name) > 1 AS clash FROM renamed
