SELECT address FROM service_requests WHERE address IS NOT NULL
EXCEPT
SELECT address FROM address_cache
