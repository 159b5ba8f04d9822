-- uses: outcomes
SELECT opa_account_num,
       count(service_request_id) AS requests,
       count(*) FILTER (is_open) AS open_requests,
       count(*) FILTER (is_validated) AS validated,
       count(DISTINCT address) AS addresses,
       count(cartodb_id) AS violations,
       count(DISTINCT casecreateddate) AS cases,
       min(requested_datetime) AS first_request_at,
       max(casecreateddate) AS last_violation_at
FROM (SELECT * FROM outcomes UNION ALL BY NAME SELECT * FROM stored_violations)
WHERE opa_account_num <> ''
GROUP BY opa_account_num
