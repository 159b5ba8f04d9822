-- uses: outcomes
SELECT service_request_id, status, address, requested_datetime, request_month, opa_account_num,
       CASE WHEN opa_account_num IS NOT NULL THEN violation_count END AS violation_count,
       is_validated, is_open
FROM outcomes
