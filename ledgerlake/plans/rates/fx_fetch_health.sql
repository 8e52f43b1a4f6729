-- Calls by outcome for every date of the feed, and the age of the newest usable quote so far.
WITH days AS (
    SELECT unnest(generate_series(min(landing_date), max(landing_date), INTERVAL 1 DAY))::DATE
        AS landing_date
    FROM fx_land_responses
), counted AS (
    SELECT landing_date, count(outcome) AS calls, count(*) FILTER (outcome = 'landed') AS landed,
           count(*) FILTER (outcome = 'http_error') AS http_errors,
           count(*) FILTER (outcome = 'bad_body') AS bad_bodies
    FROM days
    LEFT JOIN fx_land_responses USING (landing_date)
    GROUP BY landing_date
), usable AS (
    SELECT DISTINCT landing_date AS fetched_on, exchange_rate_timestamp::DATE AS quoted_on
    FROM landed_quotes
    WHERE source_currency IS NOT NULL AND exchange_rate > 0 AND quoted_on <= fetched_on
)
SELECT *,
       (landing_date - (SELECT max(quoted_on) FROM usable WHERE fetched_on <= landing_date))::INTEGER
           AS quote_age_days
FROM counted
