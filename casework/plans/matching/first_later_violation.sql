-- uses: outcomes
SELECT service_request_id, o.opa_account_num, min(cartodb_id) AS cartodb_id, casecreateddate,
       (epoch_us(casecreateddate) - epoch_us(requested_datetime)) / 1e6 AS delay_seconds
FROM outcomes o
LEFT JOIN stored_violations v
       ON v.opa_account_num = o.opa_account_num AND v.casecreateddate = o.next_violation_at
WHERE o.opa_account_num IS NOT NULL
GROUP BY ALL
