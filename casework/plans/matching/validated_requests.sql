-- uses: outcomes
SELECT service_request_id, status, address, requested_datetime, opa_account_num
FROM outcomes
WHERE is_validated
