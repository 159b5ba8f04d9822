-- uses: first_requests, first_violations
SELECT service_request_id, c.opa_account_num, count(cartodb_id) AS violation_count
FROM first_requests r
JOIN address_cache c ON c.address = r.address AND c.opa_account_num <> ''
LEFT JOIN first_violations v
       ON v.opa_account_num = c.opa_account_num AND v.casecreateddate > r.requested_datetime
GROUP BY ALL
