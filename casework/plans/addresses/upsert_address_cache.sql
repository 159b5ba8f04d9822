-- uses: stored_cache, latest_answers
SELECT * FROM stored_cache ANTI JOIN latest_answers USING (address)
UNION ALL
SELECT address, opa_account_num, TIMESTAMP '2026-04-01', TIMESTAMP '2026-04-01'
FROM latest_answers
