-- uses: answers
SELECT address, response_id, opa_account_num, fetched_at AS updated_at,
       count(*) OVER (PARTITION BY address) AS attempts
FROM answers
QUALIFY response_id = max(response_id) OVER (PARTITION BY address)
