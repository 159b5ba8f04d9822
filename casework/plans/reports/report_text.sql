-- uses: request_summary
SELECT unnest(range(1, 10))::INTEGER AS line_no,
       unnest([
           '311 Service Requests Report',
           'Generated: 2026-04-01 00:00:00',
           repeat('=', 50),
           '',
           format('Total Service Requests: {:,}', total_requests),
           '',
           format('Service Requests with Code Violations: {:,} ({:.1f}%)',
                  requests_with_violations, pct_with_violations),
           '',
           format('Service Requests with Status ''Open'': {:,} ({:.1f}%)', open_requests, pct_open)
       ]) AS line
FROM request_summary
