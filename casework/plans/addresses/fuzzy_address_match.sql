-- One edit leaves the start or the end of a text alone; the edit itself is tested at each position.
WITH failed AS (SELECT address AS f FROM address_cache WHERE coalesce(opa_account_num, '') = ''),
known AS (SELECT address AS k, opa_account_num FROM address_cache WHERE opa_account_num <> ''),
near AS (
    SELECT * FROM failed JOIN known ON left(f, 6) = left(k, 6)
    UNION
    SELECT * FROM failed JOIN known ON right(f, 10) = right(k, 10)
    UNION
    SELECT * FROM failed JOIN known ON length(f) <= 17 AND length(k) <= 17
     AND (least(length(f), length(k)) <= 7 OR left(f, 2) = left(k, 2) OR right(f, 5) = right(k, 5))
)
SELECT f AS address, min(k) AS matched_address, arg_min(opa_account_num, k) AS opa_account_num,
       count(*) AS candidate_count, count(DISTINCT opa_account_num) AS account_count
FROM near
WHERE abs(length(f) - length(k)) <= 1 AND true IN [
    left(f, n) = left(k, n) AND (
        substr(f, n + 2) IN (substr(k, n + 1), substr(k, n + 2))
        OR substr(f, n + 1) = substr(k, n + 2)
    )
    FOR n IN range(length(f) + 1)
]
GROUP BY f
