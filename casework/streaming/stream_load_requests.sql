-- uses: first_requests
SELECT service_request_id, status, address, requested_datetime FROM first_requests
