-- Each payment in Philippine pesos.
SELECT transaction_id, loan_reference_id, payment_date, p.currency, amount, p.rate AS from_rate,
       c.rate AS to_rate,
       if(p.currency = 'PHP', amount::DOUBLE, amount_usd * c.rate) AS converted_amount
FROM int_payments_currency_adjusted AS p
LEFT JOIN fx_rate_calendar AS c ON c.currency = 'PHP' AND c.calendar_date = p.payment_date
