-- uses: records_before_stop
SELECT texts[1] AS service_request_id, texts[2] AS status, texts[3] AS address,
       instant AS requested_datetime
FROM records_before_stop
WHERE feed = 'requests' AND texts[1] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY texts[1] ORDER BY page_id, record_no) = 1
