-- uses: page_records
SELECT page_id, record_no, texts[1] AS service_request_id, texts[2] AS status,
       texts[3] AS address, texts[4] AS requested_datetime
FROM page_records
WHERE feed = 'requests'
