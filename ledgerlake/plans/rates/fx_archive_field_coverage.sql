-- For each month and each field ever seen, the payloads that have a value in it.
WITH members AS (
    SELECT 'root' AS parent, fetch_id, landing_date, member.key AS name, member.value AS value
    FROM (
        SELECT *, unnest(map_entries(payload::JSON::MAP(VARCHAR, JSON))) AS member
        FROM fx_land_responses
    )
    WHERE member.key <> 'rates' OR json_type(member.value) = 'OBJECT'
    UNION ALL
    SELECT 'rates', fetch_id, landing_date, name, value FROM rate_members
), delivered AS (
    SELECT date_trunc('month', landing_date)::DATE AS landing_month, parent, name AS field_name,
           count(*) AS filled, max(landing_date) AS last_filled_date,
           min(exchange_rate) AS low_rate, max(exchange_rate) AS high_rate
    FROM members AS m
    LEFT JOIN fx_inferred_schema_load AS q
           ON parent = 'rates' AND q.fetch_id = m.fetch_id AND target_currency = name
          AND source_currency = 'USD'
    WHERE json_type(value) <> 'NULL'
    GROUP BY ALL
), months AS (
    SELECT date_trunc('month', landing_date)::DATE AS landing_month, count(*) AS payloads
    FROM fx_land_responses
    WHERE outcome = 'landed'
    GROUP BY ALL
)
SELECT landing_month, parent, field_name, payloads, coalesce(filled, 0) AS filled,
       last_filled_date, low_rate, high_rate
FROM months
JOIN fx_schema_evolution ON true
LEFT JOIN delivered USING (landing_month, parent, field_name)
