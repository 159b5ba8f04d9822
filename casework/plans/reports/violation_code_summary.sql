-- uses: violation_prior_requests, stored_violations
SELECT coalesce(violationcode, '') AS violationcode, count(*) AS violations,
       count(*) FILTER (casecreateddate <= last_requested_at + INTERVAL 30 DAY) AS prompted,
       prompted / violations * 100 AS pct_prompted
FROM stored_violations
JOIN violation_prior_requests USING (cartodb_id)
LEFT JOIN (
    SELECT DISTINCT ON (cartodb_id) cartodb_id, violationcode
    FROM violation_feed
    ORDER BY arrival_seq DESC
) USING (cartodb_id)
GROUP BY 1
