-- uses: first_requests, first_violations
WITH known AS (
    SELECT r.service_request_id, r.status, r.fetched_at, min(v.fetched_at) AS violation_fetched_at
    FROM first_requests r
    LEFT JOIN address_cache c ON c.address = r.address AND c.opa_account_num <> ''
    LEFT JOIN first_violations v
           ON v.opa_account_num = c.opa_account_num AND v.casecreateddate > r.requested_datetime
    GROUP BY ALL
)
SELECT run_at, count(service_request_id) AS total_requests,
       count(*) FILTER (violation_fetched_at <= run_at) AS requests_with_violations,
       count(*) FILTER (status IN ('Open', 'open')) AS open_requests
FROM (SELECT DISTINCT fetched_at AS run_at FROM deliveries) LEFT JOIN known ON fetched_at <= run_at
GROUP BY run_at
