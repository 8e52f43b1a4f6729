-- Each payment with the rate in force and its amount in US dollars.
SELECT transaction_id, loan_reference_id, payment_date, payment_channel, status, p.currency, amount,
       if(p.currency = 'USD', 1, c.rate) AS rate,
       if(p.currency = 'USD', payment_date, c.rate_date) AS rate_date,
       amount / if(p.currency = 'USD', 1, c.rate) AS amount_usd
FROM payments_silver AS p
LEFT JOIN fx_rate_calendar AS c ON c.currency = p.currency AND c.calendar_date = p.payment_date
