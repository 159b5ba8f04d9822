-- uses: outcomes
SELECT request_month,
       (row_number() OVER (
           PARTITION BY request_month ORDER BY validated DESC, requests DESC, opa_account_num
       ))::INTEGER AS place,
       opa_account_num, validated, requests
FROM (
    SELECT request_month, opa_account_num,
           count(*) FILTER (is_validated) AS validated, count(*) AS requests
    FROM outcomes
    GROUP BY ALL
)
WHERE validated > 0
QUALIFY place <= 10
