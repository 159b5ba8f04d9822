-- uses: page_records
-- The audit of every download of either feed.
WITH sound AS (
    SELECT * FROM checked_pages
    WHERE body_fault IS NULL AND (feed = 'requests' OR http_status < 400)
),
missing AS (
    SELECT feed, download_id, 0::BIGINT AS missing_offset FROM checked_pages
    UNION
    SELECT feed, download_id, page_offset + page_limit FROM sound WHERE len(records) > 0
    EXCEPT
    SELECT feed, download_id, page_offset FROM sound
)
SELECT feed, download_id, count(page_id) AS page_count, count(sound_page_id) AS sound_pages,
       count(id) AS records, count(id) - count(DISTINCT id) AS repeated_records,
       min(missing_offset) AS resume_offset
FROM (
    SELECT feed, download_id, page_id FROM checked_pages
    UNION ALL BY NAME
    SELECT feed, download_id, page_id AS sound_page_id FROM sound
    UNION ALL BY NAME
    SELECT feed, download_id, if(feed = 'requests', texts[1], cartodb_id::VARCHAR) AS id
    FROM page_records
    UNION ALL BY NAME
    SELECT * FROM missing
)
GROUP BY feed, download_id
