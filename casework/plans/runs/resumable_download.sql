-- uses: scan_requests, scan_violations, load_requests, latest_answers
WITH served AS (
    SELECT 'requests' AS stage, page_offset + page_position AS place, service_request_id AS id
    FROM scan_requests
    UNION ALL
    SELECT 'violations', page_offset + page_position, cartodb_id::VARCHAR FROM scan_violations
), stored AS (
    SELECT 'requests' AS stage, service_request_id AS id FROM service_requests
    UNION ALL
    SELECT 'violations', cartodb_id::VARCHAR FROM code_violations
    UNION ALL
    SELECT 'addresses', address FROM address_cache
), pending AS (
    SELECT DISTINCT address
    FROM load_requests ANTI JOIN address_cache USING (address)
    WHERE address IS NOT NULL
), handled AS (
    SELECT served.stage, place // 10000 + 1 AS step_no, served.id IS NULL AS is_unusable,
           served.id IS NOT NULL AND stored.id IS NULL
               AND place = min(place) OVER (PARTITION BY served.stage, served.id) AS is_added
    FROM served LEFT JOIN stored ON stored.stage = served.stage AND stored.id = served.id
    UNION ALL
    SELECT 'addresses', (row_number() OVER (ORDER BY address) - 1) // 300 + 1,
           coalesce(opa_account_num, '') = '', true
    FROM pending LEFT JOIN latest_answers USING (address)
), steps AS (
    SELECT stage, step_no, count(*) AS fetched, count(*) FILTER (is_added) AS added,
           count(*) FILTER (is_unusable) AS unusable
    FROM handled
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM stored WHERE stored.stage = steps.stage)
           + (sum(added) OVER (PARTITION BY stage ORDER BY step_no))::BIGINT AS stored_rows
FROM steps
