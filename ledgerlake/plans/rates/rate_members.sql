-- Each member of each landed payload's rates object, with its value as JSON.
SELECT fetch_id, landing_date, member.key AS name, member.value AS value
FROM (
    SELECT fetch_id, landing_date,
           unnest(map_entries(
               CASE WHEN json_type(payload, '$.rates') = 'OBJECT'
                    THEN payload -> '$.rates' END::MAP(VARCHAR, JSON)
           )) AS member
    FROM fx_land_responses
)
