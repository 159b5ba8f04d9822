-- uses: last_requests
SELECT service_request_id,
       CASE WHEN s.service_request_id IS NULL THEN 'missing_in_store'
            WHEN n.service_request_id IS NULL THEN 'missing_in_source'
            WHEN s.status IN ('Open', 'open') AND n.status IN ('Open', 'open') THEN NULL
            WHEN s.status IN ('Open', 'open') THEN 'closed_since'
            WHEN n.status IN ('Open', 'open') THEN 'opened_since' END AS finding,
       s.status AS stored_status, n.status AS source_status
FROM service_requests s FULL JOIN last_requests n USING (service_request_id)
WHERE finding IS NOT NULL
