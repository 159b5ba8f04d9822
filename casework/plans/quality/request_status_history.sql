-- uses: deliveries
-- The two row numbers rise together for as long as the status stays the same.
WITH stretches AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_seq)
            - row_number() OVER (PARTITION BY id, status ORDER BY arrival_seq) AS stretch
    FROM (SELECT DISTINCT * FROM deliveries WHERE service_request_id IS NOT NULL)
),
versions AS (
    SELECT service_request_id, status, min(arrival_seq) AS began,
           arg_min(fetched_at, arrival_seq) AS valid_from, count(*) AS deliveries
    FROM stretches
    GROUP BY service_request_id, status, stretch
)
SELECT service_request_id, (row_number() OVER in_order)::INTEGER AS version, status, valid_from,
       lead(valid_from) OVER in_order AS valid_to, deliveries
FROM versions
WINDOW in_order AS (PARTITION BY service_request_id ORDER BY began)
