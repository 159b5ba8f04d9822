-- uses: outcomes
SELECT request_month, count(*) AS total_requests,
       count(*) FILTER (is_validated) AS requests_with_violations,
       count(*) FILTER (is_open) AS open_requests,
       requests_with_violations / total_requests * 100 AS pct_with_violations,
       open_requests / total_requests * 100 AS pct_open
FROM outcomes
GROUP BY request_month
