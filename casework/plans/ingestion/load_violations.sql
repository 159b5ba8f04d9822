-- uses: stored_violations, first_violations
SELECT * FROM stored_violations
UNION ALL
SELECT cartodb_id, opa_account_num, casecreateddate
FROM first_violations ANTI JOIN stored_violations USING (cartodb_id)
