-- The monthly factor by bisection, summing the discounted instalments one by one.
SELECT loan_id, apr_pct, term_months, exp(rate) AS monthly_factor, exp(12 * rate) AS yearly_factor
FROM (
    SELECT *, list_reduce(
        list_transform(range(64), lambda halving: 32 / pow(2, halving)),
        lambda guess, step: guess + if(
            list_sum(list_transform(
                generate_series(1, term_months), lambda k: exp(least(-k * guess, 100))
            )) * monthly_emi > principal_amount, step, -step
        ),
        0::DOUBLE
    ) AS rate
    FROM loans_silver
)
