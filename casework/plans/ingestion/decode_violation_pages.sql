-- uses: page_records
SELECT page_id, record_no, cartodb_id, texts[2] AS opa_account_num, texts[3] AS casecreateddate
FROM page_records
WHERE feed = 'violations'
