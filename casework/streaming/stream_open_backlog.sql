-- uses: last_requests
SELECT opa_account_num, count(*) AS open_requests, min(requested_datetime) AS oldest_open_at
FROM last_requests JOIN address_cache USING (address)
WHERE opa_account_num <> '' AND status IN ('Open', 'open')
GROUP BY opa_account_num
