-- uses: deliveries
SELECT instant::DATE AS request_date, coalesce(agency_responsible, '') AS agency_responsible,
       count(DISTINCT id) AS requests, count(DISTINCT arrival_seq) AS deliveries
FROM deliveries
WHERE service_request_id IS NOT NULL AND instant IS NOT NULL
GROUP BY 1, 2
