-- uses: stored_requests, first_requests
SELECT * FROM stored_requests
UNION ALL
SELECT service_request_id, status, address, requested_datetime
FROM first_requests ANTI JOIN stored_requests USING (service_request_id)
