-- uses: stored_requests, last_requests
SELECT n.*,
       CASE
           WHEN s.service_request_id IS NULL THEN 'inserted'
           WHEN n.status IS DISTINCT FROM s.status
             OR n.address IS DISTINCT FROM s.address
             OR n.requested_datetime IS DISTINCT FROM s.requested_datetime THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM last_requests n LEFT JOIN stored_requests s USING (service_request_id)
UNION ALL
SELECT *, 'unchanged' FROM stored_requests ANTI JOIN last_requests USING (service_request_id)
