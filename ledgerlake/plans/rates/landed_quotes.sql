-- Every numeric quote, with the date on which its payload landed.
SELECT b.base_code AS source_currency,
       make_timestamp(CASE WHEN b.time_last_update_unix BETWEEN 0 AND 4102444799
                           THEN b.time_last_update_unix * 1000000 END) AS exchange_rate_timestamp,
       m.name AS target_currency,
       try_cast(m.value::VARCHAR AS DOUBLE) AS exchange_rate,
       b.landing_date
FROM rate_members AS m
JOIN fx_bronze AS b USING (fetch_id)
WHERE json_type(m.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(exchange_rate)
