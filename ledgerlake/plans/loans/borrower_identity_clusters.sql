-- Clusters as the transitive closure of shared national ids, emails and phones.
WITH RECURSIVE links AS (
    SELECT loan_id, unnest([
        'psn:' || psn, 'email:' || email,
        'phone:' || nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '\d{7,}'), '')
    ]) AS link
    FROM loans_silver
), edges AS (
    SELECT DISTINCT a.loan_id AS here, b.loan_id AS there
    FROM links AS a
    JOIN links AS b USING (link)
), reachable(loan_id, other) AS (
    SELECT loan_id, loan_id FROM loans_silver
    UNION
    SELECT r.loan_id, e.there FROM reachable AS r JOIN edges AS e ON e.here = r.other
)
SELECT loan_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_loans,
       count(DISTINCT psn) OVER (PARTITION BY cluster_id) AS cluster_psns
FROM (SELECT loan_id, min(other) AS cluster_id FROM reachable GROUP BY loan_id)
JOIN loans_silver USING (loan_id)
