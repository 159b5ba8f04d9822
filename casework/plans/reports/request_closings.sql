-- uses: qualifying_requests
-- Each request as first delivered, with the first download that showed it closed.
SELECT service_request_id, address, requested_datetime, service_name,
       min(if(status IN ('Closed', 'closed'), fetched_at, NULL)) OVER (PARTITION BY id) AS closed_at
FROM qualifying_requests
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_seq) = 1
