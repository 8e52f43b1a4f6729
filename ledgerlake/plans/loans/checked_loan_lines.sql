-- Each distinct loan line with its typed values and the first test that it fails, if any.
WITH typed AS (
    SELECT *,
           list_transform([trim(origination_date, ' '), trim(dob, ' ')], lambda written:
               CASE WHEN regexp_full_match(written, '(19|20)\d\d-\d\d?-\d\d?')
                      OR regexp_full_match(written, '\d\d?/\d\d?/(19|20)\d\d')
                    THEN try_strptime(written, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END) AS dates,
           round(try_cast(principal_amount::VARCHAR AS DECIMAL(38, 22)), 2) AS principal,
           round(try_cast(monthly_emi::VARCHAR AS DECIMAL(38, 22)), 2) AS instalment,
           round(try_cast(apr_pct::VARCHAR AS DECIMAL(38, 22)), 2) AS apr,
           string_split(lower(trim(email, ' ')), '@') AS halves
    FROM (SELECT DISTINCT * FROM loans_bronze)
)
SELECT * EXCLUDE (dates, halves), dates[1] AS originated_on, dates[2] AS born_on,
       CASE WHEN len(halves) = 2
            THEN nullif(split_part(halves[1], '+', 1), '') || '@' || nullif(halves[2], '')
       END AS mailbox,
       CASE WHEN coalesce(trim(loan_id, ' '), '') = '' THEN 'loan_id'
            WHEN dates[1] IS NULL THEN 'origination_date'
            WHEN (principal > 0 AND principal < 1000000000000) IS NOT TRUE THEN 'principal_amount'
            WHEN (instalment > 0 AND instalment < 1000000000000) IS NOT TRUE THEN 'monthly_emi'
            WHEN (term_months BETWEEN 1 AND 600) IS NOT TRUE THEN 'term_months'
       END AS reason
FROM typed
