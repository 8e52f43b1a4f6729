-- What becomes of each fetch. The payload is equal to the stored one as JSON, not as text.
SELECT fetch_id, landing_date, outcome, CASE WHEN outcome = 'landed' THEN body END AS payload
FROM (
    SELECT fetch_id, body, make_timestamp(epoch_us(fetched_at))::DATE AS landing_date,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
                WHEN try(json_type(body)) = 'OBJECT' THEN 'landed'
                ELSE 'bad_body' END AS outcome
    FROM fx_responses
)
