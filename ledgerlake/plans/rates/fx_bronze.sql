-- The known fields of each landed payload, without the load time.
SELECT fetch_id, landing_date, payload ->> '$.base_code' AS base_code,
       CASE WHEN json_type(payload, '$.time_last_update_unix') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> '$.time_last_update_unix' AS BIGINT)
       END AS time_last_update_unix,
       CASE WHEN json_type(payload, '$.rates') = 'OBJECT'
            THEN len(json_keys(payload, '$.rates'))::INTEGER
       END AS rate_entries
FROM fx_land_responses
WHERE outcome = 'landed'
