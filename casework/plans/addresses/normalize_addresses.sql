-- uses: latest_answers
SELECT f.address, clean_address,
       CASE WHEN response_id IS NULL THEN '' ELSE opa_account_num END AS opa_account_num
FROM (
    SELECT address,
           translate(address, 'abcdefghijklmnopqrstuvwxyz.', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS text,
           coalesce(array_to_string([
               CASE word WHEN 'STREET' THEN 'ST' WHEN 'AVENUE' THEN 'AVE' WHEN 'ROAD' THEN 'RD'
                         WHEN 'LANE' THEN 'LN' WHEN 'DRIVE' THEN 'DR' WHEN 'BOULEVARD' THEN 'BLVD'
                         ELSE word END
               FOR word IN regexp_extract_all(text, '[^ \t\r\n\x{A0}]+')
           ], ' '), '') AS clean_address
    FROM address_cache
    WHERE coalesce(opa_account_num, '') = ''
) f
LEFT JOIN latest_answers a ON a.address = f.clean_address
