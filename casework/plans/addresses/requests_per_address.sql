-- uses: stored_requests
SELECT address, count(*) AS request_count
FROM stored_requests
WHERE address IS NOT NULL AND requested_datetime BETWEEN '2025-01-01' AND '2025-12-31'
GROUP BY address
