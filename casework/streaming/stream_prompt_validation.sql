-- uses: qualifying_requests
SELECT DISTINCT r.service_request_id, c.opa_account_num
FROM qualifying_requests r
JOIN address_cache c ON c.address = r.address AND c.opa_account_num <> ''
WHERE EXISTS (
    SELECT 1 FROM deliveries v
    WHERE v.cartodb_id IS NOT NULL AND v.opa_account_num = c.opa_account_num
      AND v.instant > r.instant AND v.instant <= r.instant + INTERVAL 30 DAY
)
