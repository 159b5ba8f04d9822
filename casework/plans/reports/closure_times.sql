-- uses: request_closings
SELECT coalesce(service_name, '') AS service_name, count(*) AS requests, count(closed_at) AS closed,
       count(*) FILTER (days <= 7) AS within_7d,
       count(*) FILTER (days <= 30) AS within_30d,
       count(*) FILTER (days <= 90) AS within_90d,
       avg(days) AS mean_days
FROM (
    SELECT *, (epoch_us(closed_at) - epoch_us(requested_datetime)) // 86400000000 AS lag,
           if(lag < 0, 0, lag) AS days
    FROM request_closings
)
GROUP BY 1
