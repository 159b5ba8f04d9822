-- uses: incremental_run
SELECT count(*) AS total_requests,
       count(*) FILTER (violation_count > 0) AS requests_with_violations,
       count(*) FILTER (status IN ('Open', 'open')) AS open_requests,
       requests_with_violations / greatest(total_requests, 1) * 100 AS pct_with_violations,
       open_requests / greatest(total_requests, 1) * 100 AS pct_open
FROM incremental_run
