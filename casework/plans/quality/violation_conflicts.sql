-- uses: deliveries
SELECT cartodb_id, count(DISTINCT (opa_account_num, instant)) AS versions,
       first(opa_account_num ORDER BY arrival_seq) AS first_account,
       first(instant ORDER BY arrival_seq) AS first_time,
       last(opa_account_num ORDER BY arrival_seq) AS last_account,
       last(instant ORDER BY arrival_seq) AS last_time
FROM deliveries
WHERE cartodb_id IS NOT NULL
GROUP BY cartodb_id
HAVING versions > 1
