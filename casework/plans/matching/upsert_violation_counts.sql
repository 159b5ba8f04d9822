-- uses: outcomes, latest_answers
SELECT service_request_id, r.account AS opa_account_num, count(cartodb_id) AS violation_count,
       written_at AS created_at, written_at AS updated_at
FROM (
    SELECT service_request_id, requested_datetime,
           nullif(if(response_id IS NULL, o.opa_account_num, a.opa_account_num), '') AS newer,
           coalesce(newer, o.opa_account_num) AS account,
           if(newer IS NULL, TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01') AS written_at
    FROM outcomes o LEFT JOIN latest_answers a USING (address)
) r
LEFT JOIN stored_violations v
       ON v.opa_account_num = r.account AND v.casecreateddate > r.requested_datetime
WHERE r.account IS NOT NULL
GROUP BY ALL
