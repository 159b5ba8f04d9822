-- uses: pending_addresses, latest_answers
SELECT address, CASE WHEN response_id IS NULL THEN '' ELSE opa_account_num END AS opa_account_num
FROM pending_addresses LEFT JOIN latest_answers USING (address)
