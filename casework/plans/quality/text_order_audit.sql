-- uses: first_requests, first_violations
SELECT service_request_id, opa_account_num,
       count(*) FILTER (v.casecreateddate > r.requested_datetime) AS count_by_instant,
       count(*) FILTER (v.time_text > r.time_text) AS count_by_text
FROM first_requests r
JOIN address_cache USING (address)
JOIN first_violations v USING (opa_account_num)
WHERE opa_account_num <> ''
GROUP BY ALL
HAVING count_by_instant <> count_by_text
