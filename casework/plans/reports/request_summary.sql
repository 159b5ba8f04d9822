-- uses: outcomes
SELECT count(*) AS total_requests,
       count(*) FILTER (is_validated) AS requests_with_violations,
       count(*) FILTER (is_open) AS open_requests,
       requests_with_violations / greatest(total_requests, 1) * 100 AS pct_with_violations,
       open_requests / greatest(total_requests, 1) * 100 AS pct_open
FROM outcomes
