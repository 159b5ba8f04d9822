-- uses: outcomes
WITH latest AS (
    SELECT DISTINCT ON (service_request_id) * FROM request_feed ORDER BY arrival_seq DESC
),
labelled AS (
    SELECT is_validated, is_open, coalesce(service_name, '') AS kind, coalesce(zipcode, '') AS area,
           unnest(['both', 'service', 'zip', 'total']) AS level
    FROM outcomes LEFT JOIN latest USING (service_request_id)
)
SELECT level,
       if(level IN ('both', 'service'), kind, '') AS service_name,
       if(level IN ('both', 'zip'), area, '') AS zipcode,
       count(*) AS total_requests,
       count(*) FILTER (is_validated) AS requests_with_violations,
       count(*) FILTER (is_open) AS open_requests,
       requests_with_violations / total_requests * 100 AS pct_with_violations,
       open_requests / total_requests * 100 AS pct_open
FROM labelled
GROUP BY 1, 2, 3
