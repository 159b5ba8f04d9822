-- uses: later_pairs
SELECT service_request_id, cartodb_id, opa_account_num, requested_datetime, casecreateddate
FROM later_pairs
WHERE is_open
