-- The pages of both feeds, each with its records and what is wrong with its body, if anything.
SELECT *,
       try_cast(body AS JSON) AS document,
       CASE WHEN json_type(document, '$.rows') = 'ARRAY' THEN json_extract(document, '$.rows[*]')
       END AS records,
       CASE
           WHEN document IS NULL THEN 'invalid_json'
           WHEN records IS NULL THEN 'no_rows'
           WHEN false IN [list_has_all(json_keys(r), fields) FOR r IN records] THEN 'bad_record'
       END AS body_fault
FROM (
    SELECT 'requests' AS feed, *,
           ['service_request_id', 'status', 'address', 'requested_datetime'] AS fields
    FROM request_pages
    UNION ALL
    SELECT 'violations', *, ['cartodb_id', 'opa_account_num', 'casecreateddate']
    FROM violation_pages
)
