-- uses: candidates, latest_answers
SELECT address, count(*) AS account_count,
       string_agg(opa_account_num, ',' ORDER BY opa_account_num) AS accounts,
       (SELECT count(*) FROM service_requests r WHERE r.address = c.address) AS request_count
FROM candidates c SEMI JOIN latest_answers USING (response_id)
GROUP BY address
HAVING count(*) > 1
