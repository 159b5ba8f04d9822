-- uses: page_records
-- The records before whose page every page of the same download gave records too.
SELECT *
FROM page_records r
WHERE NOT EXISTS (
    SELECT 1
    FROM checked_pages p ANTI JOIN page_records USING (feed, page_id)
    WHERE p.feed = r.feed AND p.download_id = r.download_id AND p.page_id < r.page_id
)
