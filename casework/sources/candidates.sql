-- uses: answers
SELECT DISTINCT response_id, address, offered ->> '$' AS opa_account_num
FROM (
    SELECT response_id, address,
           unnest(json_extract(document, '$.features[*].properties.opa_account_num')) AS offered
    FROM answers
    WHERE json_type(document, '$.features') = 'ARRAY'
)
WHERE regexp_full_match(offered, '".+"|-?\d+')
