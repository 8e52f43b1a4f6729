-- One row per payload and target currency, without the two audit times.
SELECT * EXCLUDE (landing_date) FROM landed_quotes
