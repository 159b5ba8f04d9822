-- uses: stored_cache, latest_answers
SELECT c.address,
       coalesce(a.opa_account_num, c.opa_account_num) AS opa_account_num,
       if(a.address IS NULL, c.created_at, TIMESTAMP '2026-04-01') AS created_at,
       if(a.address IS NULL, c.updated_at, TIMESTAMP '2026-04-01') AS updated_at,
       a.address IS NOT NULL AS recovered
FROM stored_cache c
LEFT JOIN latest_answers a ON a.address = c.address AND a.opa_account_num <> ''
WHERE coalesce(c.opa_account_num, '') = ''
