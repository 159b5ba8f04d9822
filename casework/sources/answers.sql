-- Every lookup response with its parsed body, its answer and its outcome.
SELECT response_id, address, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CASE WHEN http_status < 400 THEN try_cast(body AS JSON) END AS document,
       json_extract(document, '$.features[0].properties.opa_account_num') AS first_value,
       CASE
           WHEN json_type(first_value) = 'NULL' THEN NULL
           WHEN json_type(first_value) = 'VARCHAR' OR regexp_full_match(first_value, '-?\d+')
               THEN first_value ->> '$'
           ELSE ''
       END AS opa_account_num,
       CASE
           WHEN http_status IS NULL OR (http_status >= 400 AND http_status <> 404) THEN 'error'
           WHEN http_status < 400 AND document IS NULL THEN 'error'
           WHEN opa_account_num <> '' THEN 'found'
           ELSE 'not_found'
       END AS lookup_status
FROM lookup_responses
