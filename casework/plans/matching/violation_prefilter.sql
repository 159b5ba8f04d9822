-- uses: outcomes
SELECT * FROM stored_violations SEMI JOIN outcomes USING (opa_account_num)
