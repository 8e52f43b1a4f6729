-- The type of every payload field over all fetches, and over those before 2024.
WITH members AS (
    SELECT 'root' AS parent, landing_date, member.key AS name, member.value AS value
    FROM (
        SELECT landing_date, unnest(map_entries(payload::JSON::MAP(VARCHAR, JSON))) AS member
        FROM fx_land_responses
    )
    UNION ALL
    SELECT 'rates', landing_date, name, value FROM rate_members
), kinds AS (
    SELECT parent, name, landing_date,
           CASE json_type(value)
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
               WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array'
               WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
               WHEN 'UBIGINT'
               THEN if(try_cast(value::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint')
           END AS kind,
           unnest(if(landing_date < DATE '2024-01-01', [1, 2], [2])) AS run
    FROM members
), typed AS (
    SELECT parent, name, run, min(landing_date) AS first_seen,
           CASE WHEN count(kind) = 0 THEN 'void'
                WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                ELSE 'string' END AS widest
    FROM kinds
    GROUP BY parent, name, run
)
SELECT parent, name AS field_name, min(widest) FILTER (run = 1) AS first_run_type,
       min(widest) FILTER (run = 2) AS data_type, min(first_seen) AS first_landing_date
FROM typed
GROUP BY parent, name
