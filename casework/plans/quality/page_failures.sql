-- uses: checked_pages
SELECT feed, page_id, download_id, page_offset,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            ELSE body_fault END AS reason
FROM checked_pages
WHERE reason IS NOT NULL
