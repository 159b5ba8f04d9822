-- uses: answers
SELECT address, opa_account_num, response_id
FROM answers
QUALIFY response_id = max(response_id) OVER (PARTITION BY address)
