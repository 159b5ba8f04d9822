-- uses: stored_cache, lookup_addresses
SELECT * FROM stored_cache
UNION ALL
SELECT *, TIMESTAMP '2026-04-01', TIMESTAMP '2026-04-01' FROM lookup_addresses
