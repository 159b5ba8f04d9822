-- uses: stored_requests, stored_violations
-- Every stored request with its account, if any, and the number of violations that follow it.
SELECT r.*, c.opa_account_num,
       coalesce(strftime(r.requested_datetime, '%Y-%m'), 'unknown') AS request_month,
       coalesce(r.status IN ('Open', 'open'), false) AS is_open,
       count(v.cartodb_id) AS violation_count,
       count(v.cartodb_id) > 0 AS is_validated,
       min(v.casecreateddate) AS next_violation_at
FROM stored_requests r
LEFT JOIN address_cache c ON c.address = r.address AND c.opa_account_num <> ''
LEFT JOIN stored_violations v
       ON v.opa_account_num = c.opa_account_num AND v.casecreateddate > r.requested_datetime
GROUP BY ALL
