-- uses: load_requests, load_violations, latest_answers
WITH accounts AS (
    SELECT address, opa_account_num FROM address_cache
    UNION ALL
    SELECT address, opa_account_num FROM latest_answers ANTI JOIN address_cache USING (address)
)
SELECT r.service_request_id, s.service_request_id IS NULL AS is_new, r.status, a.opa_account_num,
       CASE WHEN a.opa_account_num IS NOT NULL THEN count(cartodb_id) END AS violation_count
FROM load_requests r
LEFT JOIN service_requests s USING (service_request_id)
LEFT JOIN accounts a ON a.address = r.address AND a.opa_account_num <> ''
LEFT JOIN load_violations v
       ON v.opa_account_num = a.opa_account_num AND v.casecreateddate > r.requested_datetime
GROUP BY 1, 2, 3, 4
