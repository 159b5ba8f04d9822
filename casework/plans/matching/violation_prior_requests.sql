-- uses: later_pairs
WITH priors AS (
    SELECT cartodb_id, v.opa_account_num, count(service_request_id) AS prior_requests,
           max(requested_datetime) AS last_requested_at
    FROM code_violations v LEFT JOIN later_pairs USING (cartodb_id)
    GROUP BY ALL
)
SELECT cartodb_id, p.opa_account_num, prior_requests,
       min(service_request_id) AS last_request_id, last_requested_at
FROM priors p
LEFT JOIN outcomes o
       ON o.opa_account_num = p.opa_account_num AND o.requested_datetime = p.last_requested_at
GROUP BY ALL
