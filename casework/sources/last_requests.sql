-- uses: qualifying_requests
SELECT service_request_id, status, address, requested_datetime
FROM qualifying_requests
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_seq DESC) = 1
