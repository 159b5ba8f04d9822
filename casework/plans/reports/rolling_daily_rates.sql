-- uses: outcomes
SELECT request_date,
       count(*) FILTER (day = request_date) AS requests,
       count(*) FILTER (day = request_date AND is_validated) AS validated,
       count(day) AS requests_28d,
       count(*) FILTER (is_validated) AS validated_28d,
       validated_28d / greatest(requests_28d, 1) * 100 AS pct_validated_28d
FROM (SELECT DATE '2025-01-01' + range::INTEGER AS request_date FROM range(365))
LEFT JOIN (SELECT requested_datetime::DATE AS day, is_validated FROM outcomes)
       ON day BETWEEN request_date - 27 AND request_date
GROUP BY request_date
