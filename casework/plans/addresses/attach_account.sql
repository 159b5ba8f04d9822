-- uses: stored_requests
SELECT r.*, opa_account_num, coalesce(opa_account_num, '') <> '' AS usable
FROM stored_requests r JOIN address_cache USING (address)
