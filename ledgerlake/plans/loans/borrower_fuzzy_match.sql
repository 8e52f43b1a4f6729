-- All pairs with the same birth date are compared. DuckDB counts edits in bytes, so each pair's
-- characters are first mapped to single bytes.
WITH people AS (
    SELECT borrower_key, key_basis, dob,
           string_split(lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')), '')
               AS name
    FROM dim_borrower
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
), pairs AS (
    SELECT a.borrower_key, b.borrower_key AS candidate,
           list_transform([a.name, b.name], lambda letters: array_to_string(list_transform(
               letters, lambda letter: chr(list_position(a.name || b.name, letter))
           ), '')) AS mapped
    FROM people AS a
    JOIN people AS b ON a.dob = b.dob AND a.key_basis = 'name' AND b.key_basis = 'psn'
)
SELECT borrower_key, first(candidate ORDER BY distance, candidate) AS matched_key,
       min(distance)::INTEGER AS name_distance, count(*) AS candidates
FROM (SELECT *, levenshtein(mapped[1], mapped[2]) AS distance FROM pairs)
WHERE distance <= 2
GROUP BY borrower_key
