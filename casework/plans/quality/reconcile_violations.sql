-- uses: stored_violations, qualifying_violations
WITH newest AS (
    SELECT DISTINCT ON (cartodb_id) * FROM qualifying_violations ORDER BY arrival_seq DESC
)
SELECT cartodb_id,
       CASE WHEN s.cartodb_id IS NULL THEN 'missing_in_store'
            WHEN n.cartodb_id IS NULL THEN 'missing_in_source'
            WHEN s.opa_account_num IS DISTINCT FROM n.opa_account_num THEN 'account_changed'
            WHEN s.casecreateddate IS DISTINCT FROM n.casecreateddate THEN 'time_changed'
       END AS finding,
       s.opa_account_num AS stored_account, n.opa_account_num AS source_account,
       s.casecreateddate AS stored_time, n.casecreateddate AS source_time
FROM stored_violations s FULL JOIN newest n USING (cartodb_id)
WHERE finding IS NOT NULL
