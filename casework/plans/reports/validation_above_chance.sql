-- uses: outcomes
SELECT request_month, count(*) AS requests,
       count(*) FILTER (has_earlier) AS preceded,
       count(*) FILTER (next_violation_at <= requested_datetime + INTERVAL 30 DAY) AS followed,
       (followed - preceded) / requests * 100 AS pct_excess
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM stored_violations v
        WHERE v.opa_account_num = o.opa_account_num AND casecreateddate < requested_datetime
          AND casecreateddate >= requested_datetime - INTERVAL 30 DAY
    ) AS has_earlier
    FROM outcomes o
    WHERE opa_account_num IS NOT NULL
      AND year(requested_datetime - INTERVAL 30 DAY) = 2025
      AND year(requested_datetime + INTERVAL 30 DAY) = 2025
)
GROUP BY request_month
