-- uses: checked_pages
SELECT feed, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, min(page_id) AS first_page_id, field_name IN fields AS expected
FROM (
    SELECT feed, page_id, fields,
           unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM (SELECT feed, page_id, fields, unnest(records) AS record FROM checked_pages)
    WHERE json_type(record) = 'OBJECT'
)
GROUP BY ALL
