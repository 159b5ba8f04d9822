-- uses: pending_addresses
SELECT address, 'https://lookup.example/search/' || replace(url_encode(address), '%2F', '/') AS url
FROM pending_addresses
