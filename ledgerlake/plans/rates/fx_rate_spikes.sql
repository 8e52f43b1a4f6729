-- The daily rates more than 2% from the median of the week before and after, without the day.
SELECT r.currency, r.rate_date, r.rate, median(near.rate) AS usual_rate,
       r.rate / usual_rate - 1 AS deviation, count(*)::INTEGER AS neighbours
FROM usd_daily_rates AS r
JOIN usd_daily_rates AS near
    ON near.currency = r.currency AND abs(near.rate_date - r.rate_date) BETWEEN 1 AND 7
GROUP BY r.currency, r.rate_date, r.rate
HAVING abs(deviation) > 0.02
