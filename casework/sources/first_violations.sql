-- uses: qualifying_violations
SELECT cartodb_id, opa_account_num, casecreateddate, time_text, fetched_at
FROM qualifying_violations
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_seq) = 1
