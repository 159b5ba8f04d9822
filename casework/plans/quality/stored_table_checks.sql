WITH counts AS (
    SELECT 'service_requests' AS table_name,
           count(*) - count(service_request_id) AS null_key,
           count(service_request_id) - count(DISTINCT service_request_id) AS repeated_key,
           count(*) - count(address) AS no_address,
           count(*) - count(requested_datetime) AS no_time
    FROM service_requests
    UNION ALL BY NAME
    SELECT 'address_cache' AS table_name,
           count(*) - count(address) AS null_key,
           count(address) - count(DISTINCT address) AS repeated_key,
           count(*) - count(nullif(opa_account_num, '')) AS no_account
    FROM address_cache
    UNION ALL BY NAME
    SELECT 'code_violations' AS table_name,
           count(*) - count(cartodb_id) AS null_key,
           count(cartodb_id) - count(DISTINCT cartodb_id) AS repeated_key,
           count(*) - count(nullif(opa_account_num, '')) AS no_account,
           count(*) - count(casecreateddate) AS no_time
    FROM code_violations
)
SELECT *, check_name IN ('null_key', 'repeated_key') AND row_count > 0 AS is_error
FROM counts
UNPIVOT (row_count FOR check_name IN (null_key, repeated_key, no_address, no_account, no_time))
