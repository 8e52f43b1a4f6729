-- Each clean loan with the identity of its borrower.
SELECT *, sha256(identity_text) AS borrower_key, split_part(identity_text, ':', 1) AS key_basis
FROM (
    SELECT *,
           CASE WHEN psn IS NOT NULL THEN 'psn:' || psn
                WHEN dob IS NOT NULL AND trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
                THEN concat_ws('|', 'name:' || lower(trim(first_name, ' ')),
                               lower(trim(last_name, ' ')), strftime(dob, '%Y-%m-%d'))
                ELSE 'loan:' || loan_id END AS identity_text
    FROM loans_silver
)
