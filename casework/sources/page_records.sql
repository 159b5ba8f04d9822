-- uses: checked_pages
-- The records of the pages that are fit to load, with their fields and times read.
SELECT feed, download_id, page_id, record_no,
       [CASE WHEN json_type(record, f) = 'VARCHAR' OR regexp_full_match(record -> f, '-?\d+')
             THEN record ->> f END FOR f IN fields] AS texts,
       CASE WHEN regexp_full_match(record -> 'cartodb_id', '-?\d+')
            THEN try_cast(texts[1] AS BIGINT) END AS cartodb_id,
       CASE
           WHEN texts[-1] LIKE '0000%' OR NOT regexp_full_match(
               texts[-1],
               '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
               || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?') THEN NULL
           WHEN regexp_matches(texts[-1], '[+-]\d\d:\d\d$')
               THEN try_cast(texts[-1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
           ELSE try_cast(texts[-1] AS TIMESTAMP)
       END AS instant
FROM (
    SELECT feed, download_id, page_id, fields, unnest(records) AS record,
           (generate_subscripts(records, 1) - 1)::INTEGER AS record_no
    FROM checked_pages
    WHERE body_fault IS NULL AND (feed = 'requests' OR http_status < 400)
)
