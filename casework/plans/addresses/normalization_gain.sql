-- uses: outcomes, normalize_addresses
SELECT count(*) AS total_requests,
       count(o.opa_account_num) AS resolved_before,
       count(coalesce(o.opa_account_num, n.opa_account_num)) AS resolved_after,
       count(*) FILTER (is_validated) AS validated_before,
       count(*) FILTER (is_validated OR EXISTS (
           SELECT 1 FROM stored_violations v
           WHERE v.opa_account_num = n.opa_account_num AND v.casecreateddate > o.requested_datetime
       )) AS validated_after
FROM outcomes o
LEFT JOIN normalize_addresses n ON n.address = o.address AND n.opa_account_num <> ''
