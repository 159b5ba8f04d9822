-- uses: request_closings, stored_violations
SELECT service_request_id, c.opa_account_num, requested_datetime, closed_at,
       cartodb_id, casecreateddate
FROM request_closings r
JOIN address_cache c ON c.address = r.address AND c.opa_account_num <> ''
JOIN stored_violations v
  ON v.opa_account_num = c.opa_account_num AND casecreateddate > requested_datetime
QUALIFY row_number() OVER (PARTITION BY service_request_id ORDER BY casecreateddate, cartodb_id) = 1
    AND casecreateddate > closed_at AND casecreateddate <= closed_at + INTERVAL 30 DAY
