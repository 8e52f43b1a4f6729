-- Every member of rates that is a finite number or a string spelling one, with its loading run.
SELECT fetch_id, m.name AS target_currency,
       if(b.landing_date < DATE '2024-01-01', 1, 2) AS run_number, b.base_code AS source_currency,
       make_timestamp(CASE WHEN b.time_last_update_unix BETWEEN 0 AND 4102444799
                           THEN b.time_last_update_unix * 1000000 END) AS exchange_rate_timestamp,
       try_cast(m.value ->> '$' AS DOUBLE) AS exchange_rate
FROM rate_members AS m
JOIN fx_bronze AS b USING (fetch_id)
WHERE regexp_full_match(m.value ->> '$', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
  AND isfinite(exchange_rate)
