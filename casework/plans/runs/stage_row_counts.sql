-- uses: incremental_run
SELECT 'requests_fetched' AS stage, count(*) AS row_count FROM qualifying_requests
UNION ALL
SELECT 'violations_fetched', count(*) FROM qualifying_violations
UNION ALL
SELECT 'requests_added', count(*) FROM incremental_run WHERE is_new
UNION ALL
SELECT 'violations_added', count(*)
FROM load_violations ANTI JOIN code_violations USING (cartodb_id)
UNION ALL
SELECT 'addresses_processed', count(DISTINCT address)
FROM load_requests ANTI JOIN address_cache USING (address)
UNION ALL
SELECT 'counts_written', count(opa_account_num) FROM incremental_run
