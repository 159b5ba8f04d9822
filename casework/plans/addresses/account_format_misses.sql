-- uses: outcomes
WITH spellings AS (
    SELECT opa_account_num,
           if(regexp_full_match(opa_account_num, ' *\d{1,9} *'),
              lpad(trim(opa_account_num), 9, '0'), opa_account_num) AS clean_account
    FROM (SELECT opa_account_num FROM outcomes UNION SELECT opa_account_num FROM code_violations)
)
SELECT service_request_id, o.opa_account_num AS cached_account, clean_account,
       max(casecreateddate) AS last_violation_at
FROM (outcomes JOIN spellings USING (opa_account_num)) o
JOIN (stored_violations JOIN spellings USING (opa_account_num)) v USING (clean_account)
WHERE NOT is_validated AND casecreateddate > requested_datetime
GROUP BY ALL
