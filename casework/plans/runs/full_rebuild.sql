-- uses: first_requests, first_violations, latest_answers
WITH counted AS (
    SELECT service_request_id, status, r.address, a.opa_account_num, count(cartodb_id) AS later
    FROM first_requests r
    LEFT JOIN latest_answers a ON a.address = r.address AND a.opa_account_num <> ''
    LEFT JOIN first_violations v
           ON v.opa_account_num = a.opa_account_num AND v.casecreateddate > r.requested_datetime
    GROUP BY ALL
)
SELECT count(*) AS total_requests,
       (SELECT count(*) FROM first_violations) AS total_violations,
       count(DISTINCT address) AS cached_addresses,
       count(opa_account_num) AS counted_requests,
       coalesce(sum(later), 0)::BIGINT AS violation_count_sum,
       count(*) FILTER (later > 0) AS requests_with_violations,
       count(*) FILTER (status IN ('Open', 'open')) AS open_requests,
       requests_with_violations / greatest(total_requests, 1) * 100 AS pct_with_violations,
       open_requests / greatest(total_requests, 1) * 100 AS pct_open
FROM counted
