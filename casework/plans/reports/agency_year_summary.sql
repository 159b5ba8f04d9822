-- uses: deliveries, latest_answers
WITH firsts AS (
    SELECT *, year(instant)::INTEGER AS report_year
    FROM deliveries
    WHERE id IS NOT NULL AND instant IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, agency_responsible, report_year, id ORDER BY arrival_seq) = 1
),
requests AS (
    SELECT r.*, EXISTS (
        SELECT 1 FROM firsts v
        WHERE v.opa_account_num = a.opa_account_num
          AND v.report_year = r.report_year AND v.instant > r.instant
    ) AS is_validated
    FROM firsts r
    LEFT JOIN latest_answers a ON a.address = r.address AND a.opa_account_num <> ''
    WHERE r.agency_responsible IS NOT NULL
)
SELECT agency_responsible, report_year, count(*) AS total_requests,
       count(*) FILTER (is_validated) AS requests_with_violations,
       count(*) FILTER (status IN ('Open', 'open')) AS open_requests,
       requests_with_violations / total_requests * 100 AS pct_with_violations,
       open_requests / total_requests * 100 AS pct_open
FROM requests
GROUP BY agency_responsible, report_year
