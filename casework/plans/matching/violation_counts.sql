-- uses: outcomes
SELECT service_request_id, opa_account_num, violation_count,
       TIMESTAMP '2026-04-01' AS created_at, TIMESTAMP '2026-04-01' AS updated_at
FROM outcomes
WHERE opa_account_num IS NOT NULL
