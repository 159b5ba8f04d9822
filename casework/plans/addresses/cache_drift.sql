-- uses: latest_answers
SELECT c.address, c.opa_account_num AS cached_account, a.opa_account_num AS current_account,
       count(r.service_request_id) AS requests,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM code_violations v
           WHERE v.opa_account_num = c.opa_account_num AND v.casecreateddate > r.requested_datetime
       )) AS validated_cached,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM code_violations v
           WHERE v.opa_account_num = a.opa_account_num AND v.casecreateddate > r.requested_datetime
       )) AS validated_current
FROM address_cache c
JOIN latest_answers a USING (address)
LEFT JOIN service_requests r USING (address)
WHERE c.opa_account_num <> '' AND a.opa_account_num NOT IN ('', c.opa_account_num)
GROUP BY 1, 2, 3
