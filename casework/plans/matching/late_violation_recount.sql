-- uses: outcomes, first_violations
SELECT service_request_id, opa_account_num, violation_count AS old_count,
       violation_count + count(*) AS new_count, violation_count = 0 AS newly_validated
FROM outcomes
JOIN (SELECT * FROM first_violations ANTI JOIN code_violations USING (cartodb_id))
     USING (opa_account_num)
WHERE casecreateddate > requested_datetime
GROUP BY service_request_id, opa_account_num, violation_count
