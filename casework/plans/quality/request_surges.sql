-- uses: qualifying_requests
WITH daily AS (
    SELECT coalesce(zipcode, '') AS zipcode, instant::DATE AS request_date, count(*) AS requests
    FROM (SELECT DISTINCT ON (id) * FROM qualifying_requests ORDER BY arrival_seq)
    GROUP BY 1, 2
),
compared AS (
    SELECT d.*, coalesce(sum(e.requests), 0) / 4 AS usual
    FROM daily d
    LEFT JOIN daily e
           ON e.zipcode = d.zipcode AND d.request_date - e.request_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *, (requests - usual) / sqrt(usual + 1) AS score
FROM compared
WHERE request_date >= DATE '2025-01-29' AND score >= 4
