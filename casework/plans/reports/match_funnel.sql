-- uses: outcomes
WITH classified AS (
    SELECT service_request_id,
           CASE WHEN address IS NULL THEN 'no_address'
                WHEN address NOT IN (SELECT address FROM address_cache) THEN 'not_looked_up'
                WHEN opa_account_num IS NULL THEN 'lookup_failed'
                WHEN requested_datetime IS NULL THEN 'no_time'
                WHEN is_validated THEN 'validated'
                WHEN opa_account_num IN (SELECT opa_account_num FROM code_violations)
                    THEN 'none_later'
                ELSE 'no_violations' END AS outcome
    FROM outcomes
)
SELECT outcome, count(service_request_id) AS request_count,
       request_count / (SELECT greatest(count(*), 1) FROM outcomes) * 100 AS pct
FROM unnest(['no_address', 'not_looked_up', 'lookup_failed', 'no_time', 'no_violations',
             'none_later', 'validated']) AS steps (outcome)
LEFT JOIN classified USING (outcome)
GROUP BY outcome
