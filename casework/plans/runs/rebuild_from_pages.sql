-- uses: load_request_pages, load_violation_pages, latest_answers
WITH counted AS (
    SELECT service_request_id, status, count(cartodb_id) AS later
    FROM load_request_pages r
    LEFT JOIN latest_answers a ON a.address = r.address AND a.opa_account_num <> ''
    LEFT JOIN load_violation_pages v
           ON v.opa_account_num = a.opa_account_num AND v.casecreateddate > r.requested_datetime
    GROUP BY ALL
)
SELECT count(*) AS total_requests,
       (SELECT count(*) FROM load_violation_pages) AS total_violations,
       count(*) FILTER (later > 0) AS requests_with_violations,
       count(*) FILTER (status IN ('Open', 'open')) AS open_requests,
       requests_with_violations / greatest(total_requests, 1) * 100 AS pct_with_violations,
       open_requests / greatest(total_requests, 1) * 100 AS pct_open
FROM counted
