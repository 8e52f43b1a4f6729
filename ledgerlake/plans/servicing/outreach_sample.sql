-- The first 85% of the due pool and 2% of the other, in the order of their draw keys.
SELECT loan_id, pool, currency, monthly_emi, md5('42:' || loan_id) AS draw_key
FROM due_loans
QUALIFY row_number() OVER (PARTITION BY pool ORDER BY draw_key, loan_id)
    <= count(*) OVER (PARTITION BY pool) * if(pool = 'due', 85, 2) // 100
