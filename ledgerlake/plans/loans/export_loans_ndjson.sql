-- The number of JSON nulls in each exported loan; the text of the line is left open.
SELECT loan_id,
       (len(fields) - list_count(fields) - (lat IS NULL AND lon IS NULL)::INTEGER)::INTEGER
           AS null_values
FROM (
    SELECT loan_id, lat, lon, list_value(*COLUMNS(*)) AS fields
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (
            SELECT * REPLACE (if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon)
            FROM loans_silver
        )
    )
)
