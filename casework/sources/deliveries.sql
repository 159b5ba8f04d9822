-- Both feeds with their times read: an ISO date, or date and time, and UTC unless a zone is given.
SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at),
       CASE
           WHEN time_text LIKE '0000%' OR NOT regexp_full_match(
               time_text,
               '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
               || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?') THEN NULL
           WHEN regexp_matches(time_text, '[+-]\d\d:\d\d$')
               THEN try_cast(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
           ELSE try_cast(time_text AS TIMESTAMP)
       END AS instant
FROM (
    SELECT 'requests' AS feed, service_request_id AS id, * RENAME (requested_datetime AS time_text)
    FROM request_feed
    UNION ALL BY NAME
    SELECT 'violations' AS feed, cartodb_id::VARCHAR AS id, * RENAME (casecreateddate AS time_text)
    FROM violation_feed
)
