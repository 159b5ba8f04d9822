-- uses: outcomes
-- Every request that has an account with each violation that follows it, or with nulls.
SELECT o.*, cartodb_id, casecreateddate
FROM outcomes o
LEFT JOIN stored_violations v
       ON v.opa_account_num = o.opa_account_num AND v.casecreateddate > o.requested_datetime
WHERE o.opa_account_num IS NOT NULL
