-- uses: pending_addresses
SELECT address, (row_number() OVER (ORDER BY address))::INTEGER AS batch_position
FROM pending_addresses
QUALIFY batch_position <= 1000
