-- uses: records_before_stop
SELECT cartodb_id, texts[2] AS opa_account_num, instant AS casecreateddate
FROM records_before_stop
WHERE feed = 'violations' AND cartodb_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cartodb_id ORDER BY page_id, record_no) = 1
